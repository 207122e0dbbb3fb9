from datetime import datetime, timezone
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cellworks.functions.columns import BINARY_CELL_SCHEMA
from cellworks.jobs.index import archive_rows, audit_index, build_index, repair
from cellworks.jobs.live_index import LiveIndex
from cellworks.operators.index import (
    count_by_leading_value,
    build_index_entries,
    row_key_suffix,
    lookup_by_index,
)
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.queries.campus import CITY, NAME
from cellworks.sources.tables import CellTable
from tests.support import (
    STUDENT_CELLS,
    cells,
    make_city_cells,
    entries,
    frame,
    list_input_files,
    rows,
    rows_scanned,
)


@pytest.fixture
def student(spark, tmp_path):
    table = CellTable(spark, str(tmp_path / "student"))
    table.replace(cells(spark, STUDENT_CELLS))
    return table


def test_single_column_index_is_written_next_to_source_table(student, tmp_path):
    index = build_index(student, CITY, ts=7)
    assert index.path.endswith(f"{tmp_path}/student_information-city_index")
    assert rows(index.read()) == [
        ("Lima_s3", "f", "c", 7, "s3"),
        ("Oslo_s1", "f", "c", 7, "s1"),
        ("Oslo_s2", "f", "c", 7, "s2"),
    ]


def test_composite_index_key_follows_argument_order(student):
    index = build_index(student, f"{NAME},{CITY}", on_missing="skip")
    assert index.name == "student_information-name_information-city_index"
    assert entries(index) == {"Anna_Oslo_s1": "s1", "李雷_Oslo_s2": "s2"}


def test_build_fails_only_on_partially_populated_index_columns(student):
    with pytest.raises(Exception, match="lacks an indexed column: s3"):
        build_index(student, [CITY, NAME])
    assert (
        len(
            rows(
                build_index_entries(
                    student.read().where("row_key != 's3'"), [CITY, NAME]
                )
            )
        )
        == 2
    )


def test_invalid_column_list_creates_no_index(student, tmp_path):
    with pytest.raises(ValueError):
        build_index(student, f"{CITY},name")
    assert [path.name for path in tmp_path.iterdir()] == ["student"]


def test_rebuild_keeps_stale_entries_unless_replace_is_set(spark, student):
    build_index(student, CITY)
    student.upsert(make_city_cells(spark, ts=500, s3="Kyiv"))
    assert set(entries(build_index(student, CITY))) == {
        "Kyiv_s3",
        "Lima_s3",
        "Oslo_s1",
        "Oslo_s2",
    }
    assert set(entries(build_index(student, CITY, replace=True))) == {
        "Kyiv_s3",
        "Oslo_s1",
        "Oslo_s2",
    }


def test_repair_reassigns_colliding_key_to_remaining_row(spark, student):
    student.replace(make_city_cells(spark, b_c="a", c="a_b", k=""))
    index = build_index(student, CITY, ts=2**60)
    assert entries(index) == {"a_b_c": "c", "_k": "k"}
    student.upsert(make_city_cells(spark, ts=2, c="x", k="y"))
    assert rows(repair(student, CITY, index)) == [
        ("_k", "delete", "k", None),
        ("a_b_c", "update", "c", "b_c"),
        ("x_c", "insert", None, "c"),
        ("y_k", "insert", None, "k"),
    ]
    assert audit_index(student, CITY, index).isEmpty()
    index.compact()
    assert entries(index) == {"a_b_c": "b_c", "x_c": "c", "y_k": "k"}


def test_skewed_value_is_sorted_and_split_across_files(
    spark, student, large_data_plans
):
    student.replace(make_city_cells(spark, **{f"s{i}": "Oslo" for i in range(800)}))
    files = list_input_files(build_index(student, CITY).read())
    keys_per_file = [pq.read_table(file)["row_key"].to_pylist() for file in files]
    keys = sum(keys_per_file, [])
    assert (
        len(keys) == 800 and keys == sorted(keys) and max(map(len, keys_per_file)) < 200
    )


def test_binary_keys_are_concatenated_as_bytes(spark):
    cells_df = cells(
        spark,
        [(b"\0", "f", "q", 1, b"\xff"), (b"\x80", "f", "q", 1, b"")],
        BINARY_CELL_SCHEMA,
    )
    index_df = build_index_entries(cells_df, "f:q")
    assert rows(index_df) == [(b"_\x80", b"\x80"), (b"\xff_\0", b"\0")]
    requests_df = frame(spark, [(1, b"\xff"), (2, None)], "request_id BIGINT, v BINARY")
    assert rows(lookup_by_index(index_df, cells_df, requests_df, {"v": "f:q"}, {})) == [
        (1, b"\0")
    ]
    assert rows(count_by_leading_value(index_df, requests_df, "v")) == [
        (1, 1, b"\xff_\0", b"\xff_\0"),
        (2, 0, None, None),
    ]


def test_lookup_filters_prefix_collisions_and_stale_entries(spark, either_plan):
    people = {"s1": ("a_b", "c"), "s2": ("a", "b_c"), "s3": ("moved", "c")}
    cells_df = cells(
        spark,
        [
            (k, "information", q, 1, v)
            for k, pair in people.items()
            for q, v in zip(("city", "name"), pair)
        ],
    )
    index_df = frame(
        spark,
        [(f"a_b_c_{key}", key) for key in people],
        "index_key STRING, source_key STRING",
    )
    requests_df = frame(
        spark,
        [(1, "a_b", "c"), (2, "moved", "c")],
        "request_id BIGINT, city STRING, name STRING",
    )
    assert rows(
        lookup_by_index(
            index_df, cells_df, requests_df, {"city": CITY, "name": NAME}, {}
        )
    ) == [(1, "s1")]


def test_row_key_suffix_returns_text_after_last_underscore(spark):
    keys_df = frame(spark, zip([b"a", b"b_a", b"\xff_b_a", b"a_"]), "row_key BINARY")
    assert [suffix for (suffix,) in keys_df.select(row_key_suffix()).collect()] == [
        "a",
        "a",
        "a",
        "",
    ]


def moves(spark, ts, city, keys):
    now = datetime.now(timezone.utc)
    puts = [(ts, now, key, [("information", "city", ts, city)]) for key in keys]
    return frame(spark, puts, PUT_SCHEMA)


def test_apply_puts_scans_only_affected_buckets(spark, student, tmp_path):
    columns = ["city", *(f"other{n}" for n in range(9))]
    student.replace(
        cells(
            spark,
            [
                (f"k{n}", "information", q, 1, "Oslo")
                for n in range(3000)
                for q in columns
            ],
        )
    )
    index = build_index(student, CITY)
    keys = [f"k{n}" for n in range(0, 3000, 75)]

    def apply_after_restart(puts_df):
        LiveIndex(student, CITY, index, f"{tmp_path}/live", 20).apply_puts(
            puts_df, ["information"]
        )

    apply_after_restart(moves(spark, 2, "Lima", keys[:5]))
    with rows_scanned(spark) as scan_row_counts:
        apply_after_restart(moves(spark, 3, "Kyiv", keys))
    assert len(keys) == 40 < sum(scan_row_counts) < 1000
    assert "Kyiv_k0" in entries(index) and rows(audit_index(student, CITY, index)) == []


def test_live_index_detects_external_table_writes(spark, student, tmp_path):
    columns = f"{CITY},{NAME}"
    index = build_index(student, columns, on_missing="skip")
    live_index = LiveIndex(
        student, columns, index, f"{tmp_path}/live", cells_per_bucket=1
    )
    live_index.apply_puts(moves(spark, 300, "Kyiv", ["new"]), ["information"])
    student.upsert(make_city_cells(spark, ts=400, s1="Rome"))
    repair(student, columns, index)
    live_index.apply_puts(moves(spark, 500, "Bern", ["s1"]), ["information"])
    assert entries(index) == {"Bern_Anna_s1": "s1", "Oslo_李雷_s2": "s2"}


def test_index_rejects_undeclared_column_families(spark, student):
    with pytest.raises(Exception, match="Undeclared family 'information'"):
        build_index(student, CITY).upsert(cells(spark, STUDENT_CELLS))


def test_archive_recovers_from_crash_and_reassigns_colliding_key(
    spark, student, tmp_path, monkeypatch
):
    student.replace(make_city_cells(spark, ts=1, b_c="a", c="old"))
    student.upsert(
        make_city_cells(spark, ts=4, c="a_b").union(
            cells(spark, [("b_c", "score", "x", 5, "")])
        )
    )
    before = rows(student.read())
    index = build_index(student, CITY)
    archive = CellTable(spark, f"{tmp_path}/archive")
    assert entries(index) == {"a_b_c": "c"}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(student, "delete_rows", Mock(side_effect=InterruptedError))
        archive_rows(student, archive, 5, {CITY: index})
    for _ in range(2):
        archive_rows(student, archive, 5, {CITY: index})
        assert (rows(student.read()), rows(archive.read())) == (before[:2], before[2:])
        assert entries(index) == {"a_b_c": "b_c"}
