from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellworks.functions.columns import BINARY_CELL_SCHEMA, TEXT_CELL_SCHEMA
from cellworks.jobs.outcome import run_job
from cellworks.jobs.tables import (
    apply_puts,
    copy_newest,
    copy_versions,
    export_and_verify,
)
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.queries.writes import sample_table_rows
from cellworks.sources.datasets import MAX_PARTS, Dataset
from cellworks.sources.dumps import read_dump
from cellworks.sources.tables import CellTable
from tests.brute_force import newest
from tests.odd_campus import random_cells
from tests.support import (
    STUDENT_CELLS,
    cells,
    frame,
    lay_out,
    list_input_files,
    rows,
    read_table_rows,
)

TARGET = [
    ("s1", "information", "name", 300, "Annie"),
    ("s2", "information", "city", 100, "Rome"),
    ("s9", "information", "name", 100, "Zed"),
]


@pytest.fixture
def stored(spark, tmp_path):
    def create_table(name, records, max_versions=3, schema=TEXT_CELL_SCHEMA):
        table = CellTable(spark, str(tmp_path / name), max_versions)
        table.replace(cells(spark, records, schema))
        return table

    return create_table


def test_copy_preserves_timestamps_and_other_target_cells(stored):
    source = stored("student", STUDENT_CELLS)
    target = stored("cstudent", TARGET)
    for _ in range(2):
        copy_newest(source, target)
        assert rows(target.read()) == sorted([*STUDENT_CELLS[1:], TARGET[0], TARGET[2]])
    assert rows(target.read_latest()) == sorted(
        [*STUDENT_CELLS[2:], TARGET[0], TARGET[2]]
    )
    assert rows(source.read()) == sorted(STUDENT_CELLS)


def test_copying_adjacent_time_ranges_matches_full_copy(stored):
    source = stored("source", random_cells(1))
    target = stored("target", random_cells(2))
    copy_versions(source, target, start=0)
    copy_versions(source, target, end=0)
    assert rows(target.read()) == newest(3, random_cells(2), random_cells(1))


def test_repeated_upserts_compact_only_small_parts(spark, stored):
    batches = [
        random_cells(0),
        *(random_cells(seed, 8) for seed in range(1, MAX_PARTS + 2)),
    ]
    table = stored("t", batches[0])
    (large_part,) = table.dataset.manifest().parts
    for batch in batches[1:]:
        table.upsert(cells(spark, batch))
    parts = table.dataset.manifest().parts
    assert len(parts) <= MAX_PARTS and large_part in parts
    assert rows(table.read()) == newest(3, *batches)
    table.compact()
    assert len(table.dataset.manifest().parts) == 1
    assert rows(table.read()) == newest(3, *batches)


def test_existing_table_preserves_max_versions(spark, stored):
    reopened = CellTable(
        spark, stored("t", [("k", "f", "q", 1, "old")], max_versions=1).path, 3
    )
    reopened.upsert(cells(spark, [("k", "f", "q", 2, "new")]))
    assert rows(reopened.read()) == [("k", "f", "q", 2, "new")]


def test_replace_overwrites_table_and_preserves_reader_snapshots(spark, stored):
    table = stored("odd [name]*", STUDENT_CELLS)
    snapshot_df = table.read()
    table.replace(cells(spark, []))
    assert rows(table.read()) == [] and table.newest_ts() is None
    assert rows(snapshot_df) == sorted(STUDENT_CELLS)
    superseded_dir = list_input_files(snapshot_df)[0].parent
    assert f"file:{superseded_dir}" in table.dataset.unused_paths()


def test_files_are_compressed_and_in_unsigned_key_order(stored, large_data_plans):
    keys = [
        bytes([first, second])
        for first in (0xFF, 0, 0x80, 0x7F)
        for second in range(200)
    ]
    table = stored(
        "t", [(key, "f", "q", 1, key) for key in keys], schema=BINARY_CELL_SCHEMA
    )
    files = list_input_files(table.read())
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["row_key"].to_pylist()
    ] == sorted(keys)
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_task_failure_during_write_leaves_table_unchanged(
    stored, large_data_plans, monkeypatch
):
    source = stored("source", random_cells(1))
    target = stored("target", TARGET)
    write_part = target.dataset.write_part

    def fail_last_task(df, **kwargs):
        partition_check = F.assert_true(
            F.spark_partition_id() < 7, "lost for the test"
        ).isNull()
        return write_part(df.where(partition_check), **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(target.dataset, "write_part", fail_last_task)
        assert "lost for the test" in str(run_job(copy_newest, source, target).error)
    assert rows(target.read()) == TARGET and target.dataset.unused_paths()
    assert run_job(copy_newest, source, target).succeeded
    assert rows(target.read()) == newest(3, TARGET, newest(1, random_cells(1)))


def test_failed_initial_write_does_not_block_next_write(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "t"))
    table.dataset.write_part(cells(spark, TARGET))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(cells(spark, STUDENT_CELLS))
    assert rows(table.read()) == sorted(STUDENT_CELLS)


def test_append_compacts_small_parts_without_data_loss(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    for number in range(MAX_PARTS + 2):
        dataset.append(spark.range(number, number + 1))
    assert len(dataset.manifest().parts) == 2
    assert rows(dataset.read()) == [(number,) for number in range(MAX_PARTS + 2)]


def test_concurrent_write_with_stale_manifest_fails(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "d"))
    df = spark.range(3)
    dataset.replace(df)
    base_manifest = dataset.manifest()
    dataset.append(df)
    with pytest.raises(FileExistsError):
        dataset.publish(base_manifest, df.schema, dataset.write_part(df), {})
    assert dataset.read().count() == 6


def test_invalid_writes_are_rejected(spark, stored, tmp_path):
    table = stored("t", STUDENT_CELLS)
    with pytest.raises(Exception, match="null field"):
        table.upsert(cells(spark, [("k", "f", "q", 1, None)]))
    with pytest.raises(TypeError):
        table.upsert(cells(spark, [(b"k", "f", "q", 1, b"v")], BINARY_CELL_SCHEMA))
    with pytest.raises(ValueError, match="several versions"):
        table.apply_changes(cells(spark, STUDENT_CELLS))
    with pytest.raises(FileExistsError):
        CellTable(spark, lay_out(tmp_path / "other", {"notes.txt": b""})).replace(
            cells(spark, STUDENT_CELLS)
        )
    assert rows(table.read()) == sorted(STUDENT_CELLS)


def test_highest_put_id_wins_across_batches_until_next_upsert(spark, stored, tmp_path):
    table = stored("t", [("k", "f", "q", 5, "zz")])
    rejected = Dataset(spark, str(tmp_path / "refused"))

    def apply_batch(put_id, value):
        put_time = datetime(2025, 6, 1, tzinfo=timezone.utc)
        puts = [
            (put_id, put_time, "k", [("f", "q", 5, value)]),
            (99, put_time, "k", [("f", "q", 9, "x"), None]),
        ]
        apply_puts(frame(spark, puts, PUT_SCHEMA), table, rejected, ["f"])

    apply_batch(-1, "later put")
    table.compact()
    apply_batch(-2, "the earlier put")
    assert rows(table.read()) == [("k", "f", "q", 5, "later put")]
    assert rows(rejected.read().select("put_id", "reason", F.size("cells"))) == [
        (99, "unknown_family", 2)
    ]
    table.upsert(cells(spark, [("k", "f", "q", 5, "a plain write")]))
    assert rows(table.read()) == [("k", "f", "q", 5, "a plain write")]


def test_dump_round_trip_preserves_all_bytes(spark, stored, tmp_path):
    records = [
        (b"", "", "", -1, b""),
        (b"\\x41 %41+", "é", "\t", 2, bytes(range(256)) * 400),
    ]
    table = stored("t", records, schema=BINARY_CELL_SCHEMA)
    path = str(tmp_path / "dump")
    export_and_verify(table, path)
    assert rows(read_dump(spark, path)) == records
    with pytest.raises(FileExistsError):
        export_and_verify(table, path)


def test_corrupt_dump_is_rejected(spark, tmp_path):
    # Synthetic line with a malformed escape sequence.
    path = lay_out(tmp_path, {"part": b"k\tf\tq\t1\t\\xZ1\n"})
    with pytest.raises(Exception, match="Damaged dump: part"):
        read_dump(spark, path).collect()


def test_stored_sample_contains_all_distinct_cells_of_sampled_rows(spark, small_dir):
    sample = rows(sample_table_rows(spark, small_dir))
    keys = {cell[0] for cell in sample}
    source = {tuple(row.values()) for row in read_table_rows(small_dir, "student")}
    assert keys and sample == sorted(cell for cell in source if cell[0] in keys)


def test_declared_families_are_persisted_and_enforced_on_every_write(
    spark, stored, tmp_path
):
    def make_versions(*timestamps):
        return [("k", family, "", ts, "v") for family in "ab" for ts in timestamps]

    path = str(tmp_path / "declared")
    assert CellTable(spark, path, families={"a": 3, "b": 1}).create_if_absent()
    assert not CellTable(spark, path, families={"c": 1}).create_if_absent()
    table = CellTable(spark, path)
    rejected = Dataset(spark, str(tmp_path / "refused"))
    table.upsert(cells(spark, make_versions(1, 4)))
    table.upsert(cells(spark, make_versions(2, 3)))
    invalid_source = stored("misspelt", [*make_versions(9), ("k", "A", "", 1, "v")])
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="Undeclared family 'A'"):
            write(invalid_source.read())
    assert "Undeclared family 'A'" in str(
        run_job(copy_newest, invalid_source, table).error
    )
    put = (1, datetime.now(timezone.utc), "k", [("c", "", 9, "v")])
    apply_puts(frame(spark, [put], PUT_SCHEMA), table, rejected)
    assert rows(rejected.read().select("reason")) == [("unknown_family",)]
    for _ in range(2):
        assert rows(table.read()) == make_versions(2, 3, 4)[:3] + make_versions(4)[1:]
        table.compact()
