import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellworks.llm import queries
from cellworks.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from cellworks.plans.settings import overriding
from cellworks.plans.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.support import (
    documents,
    sort_records,
    random_prose,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Write an input file, restart the job from its checkpoint, and return all dedup results."""
    input_dir = tmp_path / "in box [1]%20"
    input_dir.mkdir()

    def run_batch(records, **options):
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(
            documents(spark, records).toArrow(),
            input_dir / file_name,
            row_group_size=50,
        )
        job = StreamingDeduplicator(
            spark, str(input_dir), str(tmp_path / "job"), **options
        )
        job.start().awaitTermination()
        return rows(job.verdicts().select("doc_id", "keep_id", "group_size", "kept"))

    return run_batch


def test_handles_edge_case_rows(deliver, either_plan):
    long_text = random_prose(0, 50_000)
    texts = [
        "Ab é",
        "aB é",
        "ab É",
        None,
        "",
        " ",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    assert deliver(
        [*enumerate(texts), (9, "x"), (9, "x"), (None, "X"), (None, "y")]
    ) == [
        (None, None, 1, True),
        (None, 9, 3, False),
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
        (9, 9, 3, False),
        (9, 9, 3, True),
    ]


def test_resolves_hash_collisions_across_restarts(spark, deliver, tmp_path):
    deliver([(5, "aa"), (1, "bb"), (2, "ccc")], digest=F.length)
    assert deliver([(3, "BB"), (0, "AA"), (4, "ddd")], digest=F.length) == [
        (0, 5, 2, False),
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
    ]
    state = spark.read.format("statestore").load(str(tmp_path / "job/progress"))
    assert rows(state.select("key.digest")) == [("2",), ("3",)]


def test_batch_replay_after_crash_is_idempotent(deliver, tmp_path):
    deliver([(1, "a"), (2, "a")])
    for commit in (tmp_path / "job/progress/commits").iterdir():
        commit.unlink()
    assert deliver([(3, "A")]) == [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]


def test_handles_hot_key_when_only_row_masks_are_broadcast(
    spark, deliver, large_data_plans
):
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "500"}):
        actual = deliver(
            [
                (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id))
                for doc_id in range(300)
            ]
        )
    assert actual == [
        (doc_id, doc_id, 1, True) if doc_id % 3 else (doc_id, 297, 100, doc_id == 297)
        for doc_id in range(300)
    ]


def test_empty_input_returns_no_rows(deliver):
    assert deliver([]) == []


def test_drop_exact_duplicates_preserves_schema(spark):
    records = [(1, "a", "en"), (2, "A", None), (2, "A", None), (None, None, "de")]
    docs = add_conflicting_columns(
        documents(spark, records), "file", "row", "_metadata", "c0"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_records(row[:3] for row in deduplicated.collect()) == [
        (None, None, "de"),
        (2, "A", None),
    ]


def test_query_matches_sql(spark, medium_dir):
    result = queries.exact_copies(spark, medium_dir)
    assert_matches_sql(result, medium_dir, queries.EXACT_COPIES_SQL)
