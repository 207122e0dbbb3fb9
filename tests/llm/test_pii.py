"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.llm import pii, queries
from cellworks.llm.pii_examples import generate_examples
from tests.llm.support import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import rows, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"@.. -+_()a1é😀\n", "a@b.c", "@b.c", "255", "256", "1.2.3", "0" * 7]
FRAGMENTS += ["4111 1111 1111 1111"]


def find_reference_matches(text):
    def is_valid_match(kind, match):
        digits = re.sub("[^0-9]", "", match)[::-1]
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.learn_tagger(generate_examples(spark))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pii.find_pattern_spans(text) == find_reference_matches(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 500_000
        + " "
        + "9" * 500_000
        + ".1.1.1 "
        + "7" * 500_000
        + " "
        + "b@" * 200_000
    )
    assert pii.find_pattern_spans(text) == []


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = generate_examples(spark, 1500, seed=1).collect()
    predictions = tagger.tag([row.text for row in held_out])
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_hand_written_sentences_are_masked(spark, tagger):
    sentences = {
        "We met Dr. Ada Quill at the fair.": "We met Dr. <NAME> at the fair.",
        "She lives at 42 Maple Street, near us.": "She lives at <ADDRESS>, near us.",
        "Please call (555) 010-4477 today.": "Please call <LOCAL_PHONE> today.",
        "His SSN 078-05-1120 was lost.": "His SSN <NATIONAL_ID> was lost.",
        "😀 a.b@example.org, 10.0.0.1, +1 (555) 010-4477": "😀 <EMAIL>, <IP>, <PHONE>",
        "pay +378282246310005 now": "pay <PHONE> now",
        "The Royal Society met in 1999. Nothing happened.": None,
    }
    masked = pii.mask_pii(documents(spark, sentences), tagger).orderBy("doc_id")
    assert [row.text for row in masked.collect()] == [
        expected or original for original, expected in sentences.items()
    ]


def test_handles_edge_case_rows(spark, tagger):
    long_text = "plain words only " * 20_000
    records = [*enumerate(EDGE_CASE_TEXTS), *[(None, long_text + "x@y.zz", None)] * 2]
    docs = add_conflicting_columns(documents(spark, records), "spans")
    actual = rows(pii.detect_pii(docs, tagger).select("doc_id", "spans"))
    assert (
        actual[:2]
        == [(None, [("email", len(long_text), len(long_text) + 6, False)])] * 2
    )
    assert actual[2:] == [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    pii_free_docs = docs.where("doc_id IS NOT NULL")
    assert rows(pii.mask_pii(pii_free_docs, tagger)) == rows(pii_free_docs)


def test_handles_empty_input_and_training_data(spark, tagger):
    untrained = pii.learn_tagger(generate_examples(spark, 0))
    assert untrained.tag(["Dr. Ada Quill", ""]) == [[], []]
    assert rows(pii.detect_pii(documents(spark, []), tagger)) == []


def test_query_includes_pattern_spans_and_does_not_flag_pii_free_documents(
    spark, medium_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    actual = queries.personal_data(spark, medium_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        matches = sorted(
            find_reference_matches(texts[row.doc_id]), key=lambda span: span[1]
        )
        expected_spans = [":".join(map(str, span)) for span in matches]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in matches) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]", texts[row.doc_id]) or not row.spans
