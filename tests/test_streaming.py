"""Streaming job tests. Recovery tests crash after writing a batch to force a replay on restart."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from cellworks.jobs.index import build_index
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.queries.campus import CITY, SCHEMAS
from cellworks.sources.datasets import Dataset
from cellworks.sources.tables import CellTable
from cellworks.sources.text import WatchedTree
from cellworks.streaming import puts, text
from cellworks.streaming.runner import StreamRun, stream_parquet
from tests.support import (
    cells,
    make_city_cells,
    dictionary,
    entries,
    frame,
    lay_out,
    rows,
)

LATE_EVENING = datetime(2025, 6, 1, 23, 59, tzinfo=timezone.utc)
LINES_SCHEMA = SCHEMAS["text_lines"]


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def table(spark, tmp_path):
    return CellTable(spark, str(tmp_path / "table"))


@pytest.fixture
def play(spark, tmp_path, monkeypatch):
    def run_with_crash_and_restart(job, schema, first_batch, second_batch, crash_after):
        input_dir = str(tmp_path / "inbox")
        crash_after.create_if_absent()
        publish = crash_after.dataset.publish

        def publish_and_crash(*args):
            publish(*args)
            raise RuntimeError("crashed for the test")

        frame(spark, first_batch, schema).coalesce(1).write.parquet(input_dir)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for the test"
        ):
            patch.setattr(crash_after.dataset, "publish", publish_and_crash)
            job(stream_parquet(spark, input_dir, schema)).awaitTermination()
        frame(spark, second_batch, schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        job(
            stream_parquet(spark, input_dir, schema, files_per_batch=1)
        ).awaitTermination()

    return run_with_crash_and_restart


def line(offset, content, days=0):
    return (
        1,
        offset,
        content,
        None,
        None if days is None else LATE_EVENING + timedelta(days),
    )


def move(put_id, row_key, city, ts):
    return put_id, LATE_EVENING, row_key, [("information", "city", ts, city)]


def test_running_word_counts(spark, play, table, run):
    terms = dictionary(spark, ["数据"])
    play(
        lambda lines: text.maintain_word_counts(lines, terms, table, run),
        LINES_SCHEMA,
        [line(0, "数据 " * 9 + "a"), line(1, None)],
        [line(2, "数据"), line(3, "b"), line(3, "b")],
        crash_after=table,
    )
    assert rows(table.read_latest().select("row_key", "value")) == [
        ("a", "1"),
        ("b", "2"),
        ("数据", "10"),
    ]


def test_daily_counts_include_late_data_and_deduplicate_lines(spark, play, table, run):
    terms = dictionary(spark)
    play(
        lambda lines: text.maintain_daily_counts(lines, terms, table, run),
        LINES_SCHEMA,
        [line(0, "a"), line(1, "a", days=400), line(2, "a", days=None)],
        [line(0, "a"), line(3, "A a")],
        crash_after=table,
    )
    assert rows(text.read_daily_counts(table)) == [
        ("2025-06-01", "a", 3),
        ("2026-07-06", "a", 1),
    ]


def test_new_word_count_stream_rejects_populated_table(spark, table, run, tmp_path):
    table.replace(cells(spark, [("a", "f", "c", 1, "100")]))
    with pytest.raises(FileExistsError):
        text.maintain_word_counts(
            stream_parquet(spark, str(tmp_path), LINES_SCHEMA),
            dictionary(spark),
            table,
            run,
        )


def test_files_are_ingested_once_regardless_of_mtime_and_name(spark, run, tmp_path):
    input_dir = tmp_path / "watched"
    output_dir = str(tmp_path / "lines")
    source = WatchedTree(spark, str(input_dir), run.progress_path)
    lay_out(input_dir, {"new": b"a\r\n\n", "plain.gz": b"c", "_spark_metadata/0": b"x"})
    text.ingest_lines(source.lines(), output_dir, run).awaitTermination()
    lay_out(input_dir, {"sub/old +": b"a", "sub/other": b"b", "sub/x._COPYING_": b"d"})
    os.utime(input_dir / "sub/old +", (1000, 1000))
    text.ingest_lines(
        source.lines(files_per_batch=1), output_dir, run
    ).awaitTermination()
    assert rows(text.read_ingested_lines(spark, output_dir)) == [
        ("new", ""),
        ("new", "a"),
        ("plain.gz", "c"),
        ("sub/old +", "a"),
        ("sub/other", "b"),
        ("sub/x._COPYING_", "d"),
    ]


def test_replica_handles_out_of_order_puts(spark, play, table, run, tmp_path):
    table.replace(make_city_cells(spark, ts=5, k="stored"))
    rejected = Dataset(spark, str(tmp_path / "refused"))
    play(
        lambda log: puts.maintain_replica(log, table, rejected, ["information"], run),
        PUT_SCHEMA,
        [move(9, "k", "ninth", 5), move(3, "", "no key", 5)],
        [
            move(2, "k", "second", 5),
            move(10, "k", "older", 4),
            move(3, "", "no key", 5),
        ],
        crash_after=table,
    )
    assert rows(table.read_latest()) == [("k", "information", "city", 5, "ninth")]
    assert rows(rejected.read().select("put_id", "reason")) == [(3, "no_row_key")]


@pytest.mark.parametrize("crashed", ["index", "table"])
def test_index_handles_updates_and_key_collisions(spark, play, table, run, crashed):
    table.replace(
        make_city_cells(spark, b_c="a", c="a_b", z="x_y", y_z="far", k="Oslo")
    )
    index = build_index(table, CITY)
    play(
        lambda log: puts.maintain_index(log, table, CITY, index, ["information"], run),
        PUT_SCHEMA,
        [move(1, "c", "Kyiv", 2), move(2, "k", "Lima", 2), move(3, "y_z", "x", 2)],
        [move(4, "k", "Oslo", 3), move(5, "c", "late", 0), move(6, "new", "", None)],
        crash_after={"index": index, "table": table}[crashed],
    )
    assert entries(index) == {
        "a_b_c": "b_c",
        "Kyiv_c": "c",
        "x_y_z": "z",
        "Oslo_k": "k",
        "_new": "new",
    }


def test_burst_detection_counts_late_puts(play, table, run):
    play(
        lambda log: puts.detect_bursts(log, table, run, min_puts=3),
        PUT_SCHEMA,
        [move(put_id, key, "", 1) for put_id, key in enumerate("aaabbcc")],
        [(7, LATE_EVENING, "b", None), move(6, "c", "", 1)],
        crash_after=table,
    )
    hour_start_ms = int(LATE_EVENING.replace(minute=0).timestamp()) * 1000
    assert rows(puts.read_bursts(table)) == [
        ("a", hour_start_ms, 3, 3),
        ("b", hour_start_ms, 3, 2),
    ]


def test_directory_source_lists_on_executors_and_reads_in_batches(spark, run, tmp_path):
    input_dir = lay_out(
        tmp_path / "watched", {f"{n % 3}/{n}": b"%d" % n for n in range(12)}
    )
    lines = WatchedTree(spark, input_dir, run.progress_path).lines(files_per_batch=7)
    query = text.ingest_lines(lines, f"{tmp_path}/lines", run)
    query.awaitTermination()
    sources = [source for batch in query.recentProgress for source in batch.sources]
    assert not any(input_dir in source.description for source in sources)
    assert len(sources) >= 2 and max(source.numInputRows for source in sources) <= 7
    ingested = rows(text.read_ingested_lines(spark, f"{tmp_path}/lines"))
    assert ingested == sorted((f"{n % 3}/{n}", str(n)) for n in range(12))


def test_file_stream_checkpoint_resumes_with_same_source_type(spark, run, tmp_path):
    for name, decompress in (("first", True), ("second", False)):
        input_dir = lay_out(tmp_path / "watched", {name: b"a"})
        lines = WatchedTree(spark, input_dir, run.progress_path, decompress).lines()
        text.ingest_lines(lines, f"{tmp_path}/lines", run).awaitTermination()
    ingested = text.read_ingested_lines(spark, f"{tmp_path}/lines")
    assert rows(ingested) == [("first", "a"), ("second", "a")]


def test_trigger_interval_is_parsed_to_seconds(spark):
    assert StreamRun("progress", "1 minute 5 seconds").interval_seconds(spark) == 65
    assert StreamRun("progress").interval_seconds(spark) is None
