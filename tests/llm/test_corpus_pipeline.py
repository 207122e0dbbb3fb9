import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    sort_records,
    random_prose,
    add_conflicting_columns,
)
from tests.support import rows

ORIGINAL = random_prose(0, 300)
LONG = random_prose(1, 20_000)

# The email address is synthetic test data.
RECORDS = [
    (1, ORIGINAL, "en"),
    (2, ORIGINAL.upper(), "en"),
    (3, ORIGINAL + " and more", None),
    (4, "please write to kim@example.org soon", "en"),
    (5, "12345 !!!", "en"),
    (6, None, "en"),
    (7, "", None),
    (8, "только по-русски", None),
    (9, LONG, "en"),
    (9, LONG, "en"),
    (None, "a row without an id", "en"),
]
EXPECTED_RECORDS = [
    (None, "a row without an id"),
    (2, ORIGINAL.upper()),
    (4, "please write to <EMAIL> soon"),
    (9, LONG),
]


def test_each_stage_transforms_rows_and_preserves_schema(spark):
    docs = add_conflicting_columns(
        documents(spark, RECORDS), "score", "kept", "spans", "row", "length"
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").toArrow())
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs.select("doc_id"))]
    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 3, 4, 9, 9],
        "exact_dedup": [None, 2, 3, 4, 9],
        "near_dedup": [None, 2, 4, 9],
        "pii": [None, 2, 4, 9],
    }
    expected = sort_records(
        (doc_id, text, len(text)) for doc_id, text in EXPECTED_RECORDS
    )
    assert rows(docs.select("doc_id", "text", "n_chars")) == expected


@pytest.mark.parametrize(
    ("records", "survivors"), [(RECORDS, EXPECTED_RECORDS), ([], [])]
)
def test_pipeline_packs_exactly_the_retained_documents(
    spark, tmp_path, ids_of, records, survivors
):
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected = [(doc_id, len(ids_of(text)) + 1) for doc_id, text in survivors]
    assert rows(packed.groupBy("doc_id").sum("length")) == expected
