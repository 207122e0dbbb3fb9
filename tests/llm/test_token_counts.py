import pytest
from pyspark.sql import functions as F

from cellworks.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    add_conflicting_columns,
)
from tests.support import frame, rows

COUNTS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT, n_bytes BIGINT"
)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "totals"))


@pytest.fixture
def counts(spark):
    return lambda *records: frame(spark, records, COUNTS_SCHEMA)


def test_edge_case_token_counts_match_reference_tokenizer(spark, codec, ids_of):
    records = [
        (doc_id, text, "en", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [(None, "twice", None, "web")] * 2
    docs = add_conflicting_columns(documents(spark, records), "n_tokens", "tokenizer")
    assert rows(count_tokens(docs, codec)) == sort_records(
        (
            doc_id,
            source,
            lang,
            len((text or "").encode()),
            len(ids_of(text)),
            codec.version,
        )
        for doc_id, text, lang, source in records
    )


def test_rollup_aggregates_inserts_deletes_and_updates(rollup, counts):
    large_row = ("web", "en", "v1", 2**40, 30)
    small_row = ("web", "en", "v1", 5, 20)
    other_rows = [
        ("news", None, "v1", 7, 9),
        (None, "de", "v1", None, 3),
        ("web", "en", "v2", 4, 20),
    ]
    rollup.commit(
        build_insert_deltas(
            add_conflicting_columns(
                counts(large_row, small_row, small_row, *other_rows), "n_docs"
            )
        ),
        0,
    )
    rollup.commit(build_delete_deltas(counts(small_row, other_rows[0])), 1)
    rollup.commit(
        build_update_deltas(counts(small_row), counts(("web", "fr", "v1", 6, 20))), 2
    )
    assert rows(rollup.totals()) == [
        (None, "de", "v1", 1, 0, 3),
        ("web", "en", "v1", 1, 2**40, 30),
        ("web", "en", "v2", 1, 4, 20),
        ("web", "fr", "v1", 1, 6, 20),
    ]
    assert rows(
        rollup.report().where("level IN ('all', 'source') AND tokenizer = 'v1'")
    ) == [
        (None, None, "v1", "all", 3, 2**40 + 6, 53),
        (None, None, "v1", "source", 1, 0, 3),
        ("web", None, "v1", "source", 2, 2**40 + 6, 50),
    ]


def test_batch_commit_is_idempotent(spark, rollup, counts, tmp_path):
    batch = build_insert_deltas(counts(("web", "en", "v1", 5, 20)))
    assert [rollup.commit(batch, batch_id) for batch_id in (0, 0, 1, 0)] == [
        True,
        False,
        True,
        False,
    ]
    assert not TokenRollup(spark, str(tmp_path / "totals")).commit(batch, 1)
    with pytest.raises(ValueError, match="Batch 2"):
        rollup.commit(batch, 3)
    assert rows(rollup.totals()) == [("web", "en", "v1", 2, 10, 40)]


def test_failed_batch_leaves_state_unchanged_and_can_be_retried(rollup, counts):
    batch = build_insert_deltas(counts(("web", "en", "v1", 5, 20)))
    rollup.commit(batch, 0)
    with pytest.raises(Exception, match="lost"):
        rollup.commit(batch.withColumn("n_docs", F.raise_error("lost").cast("long")), 1)
    assert rollup.last_batch() == 0 and rollup.commit(batch, 1)
    assert rows(rollup.totals()) == [("web", "en", "v1", 2, 10, 40)]


def test_empty_batches_only_advance_batch_id(spark, codec, rollup):
    for batch_id in (0, 1):
        assert rollup.commit(
            build_insert_deltas(count_tokens(documents(spark, []), codec)), batch_id
        )
    assert rollup.last_batch() == 1 and rows(rollup.totals()) == []
