import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cellworks.functions.columns import BINARY_CELL_SCHEMA, ColumnName, parse_columns
from cellworks.operators.history import build_value_history
from cellworks.operators.rows import (
    decode_values,
    read_column,
    sample_rows,
    to_cells,
    to_rows,
)
from cellworks.operators.versions import (
    latest_cells,
    merge_cells,
    latest_versions,
    prune_hot_versions,
)
from cellworks.queries.scans import decode_binary_cells
from tests.brute_force import newest, versions_by_column
from tests.odd_campus import random_cells
from tests.support import STUDENT_CELLS, cells, frame, rows, read_table_rows


@pytest.mark.parametrize("text", ["name", "f:", ":q", "a:b:c", "", "f:a,", "f:a,b", []])
def test_parse_columns_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        parse_columns(text)


@pytest.mark.parametrize("limit", [1, 3])
def test_latest_versions_matches_brute_force(spark, either_plan, limit):
    records = random_cells(1)
    assert rows(latest_versions(cells(spark, records), limit)) == newest(limit, records)


def test_merge_prefers_updates_only_on_timestamp_ties(spark, either_plan):
    target, updates = random_cells(2), random_cells(3)
    assert rows(merge_cells(cells(spark, target), cells(spark, updates))) == newest(
        3, target, updates
    )


def test_prune_hot_versions_drops_old_versions_and_duplicates(spark, large_data_plans):
    skewed_df = spark.range(30_000, numPartitions=4).select(
        F.lit("guest").alias("row_key"),
        F.lit("f").alias("family"),
        (F.col("id") % 2).cast("string").alias("qualifier"),
        (F.col("id") % 2 * F.col("id")).alias("ts"),
        F.lit("v").alias("value"),
    )
    assert rows(prune_hot_versions(skewed_df, 3).groupBy("qualifier").count()) == [
        ("0", 1),
        ("1", 3),
    ]


def test_binary_tie_break_uses_unsigned_byte_order(spark):
    tied_cells = [
        (b"\0", "f", "q", 1, value) for value in (b"", b"\x7f", b"\xff", b"\x80\x00")
    ]
    assert rows(latest_cells(cells(spark, tied_cells, BINARY_CELL_SCHEMA))) == [
        (b"\0", "f", "q", 1, b"\xff")
    ]


@pytest.mark.parametrize("slice_bits", [0, 3, 22])
def test_value_history_is_independent_of_slice_bits(
    spark, large_data_plans, slice_bits
):
    records = random_cells(4)
    expected = []
    for column, versions in versions_by_column(records).items():
        periods = [
            list(period)
            for _, period in groupby(versions, key=lambda version: version[1])
        ]
        end_times = [period[0][0] for period in periods[1:]] + [None]
        expected += [
            (*column, p[0][0], end, p[0][1], len(p))
            for p, end in zip(periods, end_times)
        ]
    assert rows(build_value_history(cells(spark, records), slice_bits)) == expected


def test_read_column_includes_rows_missing_the_column(spark):
    assert rows(read_column(cells(spark, STUDENT_CELLS), "information:name")) == [
        ("s1", "Anna", "row = s1\tAnna"),
        ("s2", "李雷", "row = s2\t李雷"),
        ("s3", None, "row = s3\tnull"),
        ("s4", None, "row = s4\tnull"),
    ]


def test_read_column_replaces_invalid_utf8_in_display_text(spark):
    result_df = read_column(
        cells(spark, [(b"k\xff", "f", "q", 1, b"\xfe")], BINARY_CELL_SCHEMA), "f:q"
    )
    assert rows(result_df) == [
        (b"k\xff", b"\xfe", b"row = k\xff\t\xfe".decode(errors="replace"))
    ]


@pytest.mark.parametrize(
    ("kind", "one", "empty"), [("STRING", "é", ""), ("BINARY", b"\xff", b"")]
)
def test_to_cells_and_to_rows_round_trip(spark, kind, one, empty):
    valid_rows = [(one, empty, None), (one + one, one, one)]
    input_df = frame(
        spark,
        [*valid_rows, (None, one, one), (empty, one, one)],
        f"k {kind}, a {kind}, b {kind}",
    )
    column_mapping = {"a": "f:a", "b": ColumnName("g", "")}
    assert (
        rows(to_rows(to_cells(input_df, "k", column_mapping, 5), column_mapping))
        == valid_rows
    )


def test_decode_values_matches_python(spark):
    # Synthetic test data containing malformed UTF-8.
    rng = random.Random(5)
    alphabet = b"1-\n\x80\x90\xa0\xbf\xc0\xc2\xe0\xe6\xed\xf0\xf4\xfe"
    values = {bytes(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3000)}
    for value, is_utf8, text, number in decode_values(
        frame(spark, zip(values), "value BINARY")
    ).collect():
        assert text == value.decode(errors="replace")
        assert is_utf8 == (text.encode() == value)
        assert number == (int(value) if value.removeprefix(b"-").isdigit() else None)


def test_decode_binary_cells_uses_latest_version(spark, odd_dir):
    cards = [
        tuple(row.values())
        for row in read_table_rows(odd_dir, "card_cells")
        if row["family"] == "card"
    ]
    expected = [
        (k.hex().upper(), q, v.decode(errors="replace"))
        for k, _, q, _, v in newest(1, cards)
    ]
    decoded_df = decode_binary_cells(spark, odd_dir)
    assert rows(decoded_df.select("row_key_hex", "qualifier", "value_text")) == expected


def test_sampling_keeps_whole_rows_and_is_deterministic(spark):
    keys_df = spark.range(30_000).select(
        (F.col("id") % 10_000).cast("string").alias("row_key")
    )

    def count_sampled_by_key(df, seed):
        return dict(sample_rows(df, 0.1, seed).groupBy("row_key").count().collect())

    counts = count_sampled_by_key(keys_df, 0)
    assert 880 <= len(counts) <= 1120 and set(counts.values()) == {3}
    assert (
        counts
        == count_sampled_by_key(keys_df.repartition(3), 0)
        != count_sampled_by_key(keys_df, 1)
    )
