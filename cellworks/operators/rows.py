"""Pivoting and unpivoting between cells and rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cellworks.functions.columns import (
    CELL_FIELDS,
    ColumnName,
    Columns,
    matches_any_column,
)
from cellworks.functions.values import parse_integer, decode_utf8, format_row, in_sample
from cellworks.operators.versions import latest_cells
from cellworks.plans.skew import aggregate_skew_aware

Fields = Mapping[str, str | ColumnName]


def select_columns(cells: DataFrame, columns: Columns) -> DataFrame:
    """Filter cells to the given columns, dropping rows that have none of them."""
    return cells.where(matches_any_column(columns))


def to_rows(cells: DataFrame, fields: Fields) -> DataFrame:
    """Pivot cells to one row per row key, with each column's latest value, or null if missing.

    ``fields`` maps output names to columns. For all other cells, only the distinct keys are read.
    """
    return (
        cells.select("row_key")
        .distinct()
        .join(to_rows_with_any_column(cells, fields), "row_key", "left")
    )


def to_rows_with_any_column(cells: DataFrame, fields: Fields) -> DataFrame:
    """Pivot like ``to_rows``, but read only the rows that have at least one of the columns.

    Versions are resolved and pivoted in a single aggregation.
    """

    def latest_value(column: str | ColumnName) -> Column:
        return F.max(
            F.when(ColumnName.parse(column).matches(), F.struct("ts", "value"))
        )["value"]

    selected = select_columns(cells, fields.values())
    return selected.groupBy("row_key").agg(
        *(latest_value(c).alias(name) for name, c in fields.items())
    )


def read_column(cells: DataFrame, column: str | ColumnName) -> DataFrame:
    """Return ``row_key``, ``value`` and a printable ``line`` per row, even if it has no value."""
    rows = to_rows(cells, {"value": column})
    return rows.withColumn("line", format_row(F.col("row_key"), F.col("value")))


def to_nested_rows(cells: DataFrame) -> DataFrame:
    """Return one record per row with its latest ``cells`` in column order and ``column_count``.

    Old versions are dropped first, so a record holds only one cell per column.
    """
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("family", "qualifier", "ts", "value"))
    )
    agg_exprs = (F.count("*").alias("column_count"), sorted_cells.alias("cells"))
    return aggregate_skew_aware(
        cells,
        ["row_key"],
        lambda df: latest_cells(df).groupBy("row_key").agg(*agg_exprs),
    )


def to_cells(
    records: DataFrame, key_col: str, fields: Fields, ts: Column | int
) -> DataFrame:
    """Unpivot records to one cell per non-null field, skipping records with a null or empty key.

    ``fields`` maps the records' column names to table columns. Values are stored as text, with
    numbers in decimal and dates as yyyy-MM-dd, or as bytes if any of the fields is binary.
    """

    def infer_storage_type(*names: str) -> str:
        has_binary = any(
            isinstance(records.schema[name].dataType, BinaryType) for name in names
        )
        return "binary" if has_binary else "string"

    def build_cell(name: str, column: ColumnName) -> Column:
        return F.struct(
            F.lit(column.family).alias("family"),
            F.lit(column.qualifier).alias("qualifier"),
            F.col(name).cast("string").cast(infer_storage_type(*fields)).alias("value"),
        )

    cells = F.array(
        *(build_cell(name, ColumnName.parse(column)) for name, column in fields.items())
    )
    row_key = F.col(key_col).cast(infer_storage_type(key_col))
    return (
        records.where(F.length(row_key) > 0)
        .select(
            row_key.alias("row_key"),
            F.lit(ts).cast("long").alias("ts"),
            F.inline(cells),
        )
        .where(F.col("value").isNotNull())
        .select(*CELL_FIELDS)
    )


def decode_values(cells: DataFrame) -> DataFrame:
    """Add ``is_utf8``, ``value_text`` and ``value_number``. Malformed bytes never fail the job."""
    value = F.col("value")
    return cells.withColumns(
        {
            "is_utf8": F.is_valid_utf8(value.cast("string")),
            "value_text": decode_utf8(value),
            "value_number": parse_integer(value),
        }
    )


def sample_rows(cells: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample rows by a hash of the seed and row key, keeping all cells of each sampled row."""
    return cells.where(in_sample("row_key", fraction, seed))
