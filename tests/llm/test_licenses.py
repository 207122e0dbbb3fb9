import textwrap

import numpy as np
import pytest

from cellworks.llm import licenses, queries
from cellworks.llm.fitting import softmax
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    add_conflicting_columns,
)
from tests.support import executed_plan, frame, rows, read_table_rows

# Worded differently from every training paragraph.
HELD_OUT_SAMPLES = {
    "Our code is released to everyone under the MIT License!": "MIT",
    "PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON OBTAINING A COPY OF THIS "
    "SOFTWARE AND ASSOCIATED DOCUMENTATION FILES, to deal in it": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it': "Apache",
    "You can share it under the GNU General Public License, version 2.": "GPL",
    "You can share it under the GNU Lesser General Public License, version 2.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3": "AGPL",
    "Photo by a friend, licensed under CC BY-NC 3.0": "CC-BY-NC",
    "All articles are published under CC BY-SA 4.0": "CC-BY-SA",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 1998 Some Press. All Rights Reserved.": "proprietary",
    "Licensed under the Zlib License.": "unknown",
    "Released under the Common Development and Distribution License.": "unknown",
    "A fishing license costs ten pounds.": "unknown",
    "Ich komme mit dem Zug.": "unknown",
    "The general public has rights.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.build_default_model(spark)


def test_classifies_held_out_samples(spark, model):
    result = licenses.scan_licenses(documents(spark, HELD_OUT_SAMPLES), model).orderBy(
        "doc_id"
    )
    assert (
        dict(zip(HELD_OUT_SAMPLES, (row.license for row in result.collect())))
        == HELD_OUT_SAMPLES
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    bsd_prefix = "Redistribution and use in source and binary forms, with or without modification"
    docs = documents(spark, [f"{bsd_prefix}, are permitted to nobody."])
    (paragraph,) = licenses.classify_paragraphs(docs, model).collect()
    assert (
        paragraph.family == "BSD"
        and 0 < paragraph.template_share < licenses.MIN_TEMPLATE_SHARE
    )
    assert rows(licenses.scan_licenses(docs, model)) == [(0, "unknown", None, "", 0, 1)]


def test_line_wrapped_notices_are_detected_and_counted_once(spark, model):
    # The license headers and copyright holder are synthetic test data.
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    )
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in it."
    )
    header = textwrap.fill(bsd, 72)
    expected = {
        header: ("BSD", 1),
        "\r\n * ".join(["/*", *textwrap.wrap(bsd, 20)]): ("BSD", 1),
        f"{header}\n\n{header}": ("BSD", 2),
        f"© 1998 Some Press. All Rights Reserved.\n{header}": ("BSD,proprietary", 2),
        f"{textwrap.fill(mit, 72)}\n{header}": ("BSD,MIT", 2),
        textwrap.fill(f"{random_prose(0, 500)} {bsd} {random_prose(1, 500)}", 72): (
            "BSD",
            1,
        ),
        f"Some words\n{bsd}\nMore words": ("BSD", 1),
        header.replace("\n", "\n \n"): ("", 0),
    }
    actual = (
        licenses.scan_licenses(documents(spark, expected), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.families, row.n_confirmed) for row in actual] == list(
        expected.values()
    )
    assert (actual[0].license, actual[0].n_unconfirmed) == ("BSD", 0)


def test_handles_edge_case_rows_without_python_udfs(spark, model, either_plan):
    long_text = f"All rights reserved.\n{random_prose(0, 100_000)}\n\nReleased under the MIT License."
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (None, "License: MPL-2.0"),
    ]
    docs = add_conflicting_columns(
        documents(spark, records), "family", "paragraph", "ngram"
    )
    result = licenses.scan_licenses(docs, model).select(
        "doc_id", "families", "n_confirmed"
    )
    no_license_rows = [(doc_id, "", 0) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert rows(result) == [
        (None, "MPL", 1),
        *no_license_rows,
        (20, "MIT,proprietary", 2),
    ]
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_calibration_corrects_overconfidence_and_unknown_class_bias():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 4))
    labels = rng.multinomial(1, softmax(logits))
    temperature, bias = licenses.calibrate(2 * (logits - [1.5, 0, 0, 0]), labels)
    assert (temperature, bias) == pytest.approx((2, 1.5), abs=0.26)


def test_handles_empty_input_and_training_data(spark, model):
    assert rows(licenses.scan_licenses(documents(spark, []), model)) == []
    null_text_df = frame(spark, [("MIT", None)], "family STRING, text STRING")
    untrained = licenses.learn_licenses(null_text_df, null_text_df)
    result = licenses.scan_licenses(documents(spark, ["MIT"]), untrained)
    assert rows(result) == [(0, "unknown", None, "", 0, 0)]


def test_query_detects_all_notices_without_false_positives(spark, medium_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    result = queries.document_licenses(spark, medium_dir)
    assert rows(result.select("doc_id", "families")) == sorted(
        (
            doc["doc_id"],
            ",".join(
                family for family, marker in markers.items() if marker in doc["text"]
            ),
        )
        for doc in read_table_rows(medium_dir, "documents")
    )
