"""Secondary indexes: building, auditing and querying them.

An index has one entry ``(index_key, source_key)`` per row. The key is the row's indexed values,
each followed by an underscore, and then its row key, so equal values sort together and even the
most frequent value yields distinct keys. It is stored as a cell table keyed by ``index_key``.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cellworks.functions.columns import PAYLOAD_COLUMN, Columns, parse_columns
from cellworks.functions.values import KEY_SEPARATOR, decode_utf8, index_key, required
from cellworks.operators.reads import count_in_ranges
from cellworks.operators.rows import Fields, to_rows_with_any_column, select_columns
from cellworks.plans.joins import (
    fan_out_join,
    filter_requested_keys,
    push_down_prefix_filter,
)
from cellworks.plans.sizing import checkpoint_sized

OnMissing = Literal["error", "skip"]


def index_table_name(table: str, columns: Columns) -> str:
    """The conventional name of an index, such as ``student_information-city_index``."""
    parts = (f"{column.family}-{column.qualifier}" for column in parse_columns(columns))
    return "_".join([table, *parts, "index"])


def build_index_entries(
    cells: DataFrame, columns: Columns, on_missing: OnMissing = "error"
) -> DataFrame:
    """Build one entry per row with all ``columns``, using their latest values in the given order.

    Rows with none of the columns are not read. A row with only some fails the job, unless
    ``on_missing`` is ``"skip"``. Keys are not escaped, so keys of different rows can collide.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError(f"on_missing is 'error' or 'skip', not {on_missing!r}")
    fields = {f"value_{i}": column for i, column in enumerate(parse_columns(columns))}
    key = index_key(
        [F.col(name) for name in fields], F.col("row_key"), _key_type(cells)
    )
    if on_missing == "error":
        key = required(
            key,
            F.concat(
                F.lit("Row lacks an indexed column: "), decode_utf8(F.col("row_key"))
            ),
        )
    entries = to_rows_with_any_column(cells, fields).select(
        key.alias("index_key"), F.col("row_key").alias("source_key")
    )
    return (
        entries.where(F.col("index_key").isNotNull())
        if on_missing == "skip"
        else entries
    )


def entries_to_cells(entries: DataFrame, ts: Column | int) -> DataFrame:
    """Convert index entries to cells. On a key collision, a table keeps the largest source key."""
    return entries.select(
        F.col("index_key").alias("row_key"),
        F.lit(PAYLOAD_COLUMN.family).alias("family"),
        F.lit(PAYLOAD_COLUMN.qualifier).alias("qualifier"),
        F.lit(ts).cast("long").alias("ts"),
        F.col("source_key").alias("value"),
    )


def cells_to_entries(cells: DataFrame) -> DataFrame:
    """Convert stored index cells to entries, with the ``ts`` at which each was last written."""
    return cells.select(
        F.col("row_key").alias("index_key"), F.col("value").alias("source_key"), "ts"
    )


def find_incomplete_rows(cells: DataFrame, columns: Columns) -> DataFrame:
    """Find rows that would fail an index build, with their ``missing_columns`` in index order."""
    columns = parse_columns(columns)
    missing = (F.when(~F.bool_or(column.matches()), str(column)) for column in columns)
    return (
        select_columns(cells, columns)
        .groupBy("row_key")
        .agg(F.concat_ws(",", *missing).alias("missing_columns"))
        .where(F.col("missing_columns") != "")
    )


def find_key_collisions(entries: DataFrame) -> DataFrame:
    """Find entries that share an index key; ``kept`` flags the one a stored index retains.

    At most one entry can collide per underscore in the key, so window partitions stay small.
    """
    key_window = Window.partitionBy("index_key")
    return (
        entries.withColumns(
            {
                "claimants": F.count("*").over(key_window),
                "kept": F.col("source_key") == F.max("source_key").over(key_window),
            }
        )
        .where(F.col("claimants") > 1)
        .select("source_key", "index_key", "kept")
    )


def diff_indexes(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each key's ``action`` (insert, update, delete) to sync ``stored`` to ``expected``."""
    combined = stored.select("index_key", F.col("source_key").alias("old")).unionByName(
        expected.select("index_key", F.col("source_key").alias("new")),
        allowMissingColumns=True,
    )
    old = F.col("old_source_key")
    new = F.col("new_source_key")
    action = (
        F.when(new.isNull(), "delete").when(old.isNull(), "insert").otherwise("update")
    )
    return (
        combined.groupBy("index_key")
        .agg(F.max("old").alias("old_source_key"), F.max("new").alias("new_source_key"))
        .where(~old.eqNullSafe(new))
        .select("index_key", action.alias("action"), old, new)
    )


def row_key_suffix() -> Column:
    """Return the row key after its last underscore. Only rows with equal suffixes can collide."""
    return F.substring_index(F.col("row_key").cast("string"), KEY_SEPARATOR, -1)


def lookup_by_index(
    entries: DataFrame, cells: DataFrame, requests: DataFrame, by: Fields, fetch: Fields
) -> DataFrame:
    """Look up rows through an index and fetch additional columns for them.

    ``by`` maps columns of ``requests`` to the indexed columns, in index order. The result has
    ``request_id``, ``source_key`` and the ``fetch`` fields. Since keys are not escaped and entries
    can be stale, every candidate row is verified against its current values.
    """
    key_type = _key_type(cells)
    prefix = index_key([F.col(name) for name in by], F.lit(""), key_type)
    lookups = checkpoint_sized(
        requests.select("request_id", *by, prefix.alias("prefix"))
    )
    prefix_length = F.length("index_key") - F.length(F.col("source_key").cast(key_type))
    by_prefix = push_down_prefix_filter(entries, "index_key", lookups, "prefix").select(
        F.substring("index_key", F.lit(1), prefix_length).alias("prefix"),
        F.col("source_key").alias("row_key"),
    )
    candidates = checkpoint_sized(filter_requested_keys(by_prefix, lookups, ["prefix"]))
    fields = {**by, **fetch}
    pruned_cells = push_down_prefix_filter(
        select_columns(cells, fields.values()), "row_key", candidates, "row_key"
    )
    verified = (
        to_rows_with_any_column(
            filter_requested_keys(pruned_cells, candidates, ["row_key"]), fields
        )
        .withColumn("prefix", prefix)
        .join(candidates.join_side(), ["row_key", "prefix"], "left_semi")
    )
    matches = fan_out_join(verified.drop("prefix"), lookups, list(by))
    return matches.select("request_id", F.col("row_key").alias("source_key"), *fetch)


def count_by_leading_value(
    entries: DataFrame, requests: DataFrame, value_col: str
) -> DataFrame:
    """Count stored index keys prefixed by ``value_col`` and an underscore, per ``request_id``.

    The output schema is that of ``count_in_ranges``. A null value matches nothing.
    """
    key_type = entries.schema["index_key"].dataType

    def build_bound(suffix: str) -> Column:
        bound = F.concat(F.col(value_col).cast(key_type), F.lit(suffix).cast(key_type))
        return F.coalesce(bound, F.lit(KEY_SEPARATOR).cast(key_type))

    ranges = requests.select(
        "request_id",
        build_bound(KEY_SEPARATOR).alias("start"),
        build_bound(chr(ord(KEY_SEPARATOR) + 1)).alias("stop"),
    )
    return count_in_ranges(entries.select(F.col("index_key").alias("key")), ranges)


def _key_type(cells: DataFrame) -> str:
    dtypes = (cells.schema[name].dataType for name in ("row_key", "value"))
    return (
        "binary" if any(isinstance(dtype, BinaryType) for dtype in dtypes) else "string"
    )
