"""Data profiling and reconciliation reports for schemaless tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.columns import COLUMN_KEY, Columns
from cellworks.operators.rows import select_columns
from cellworks.operators.versions import deduplicate_versions, latest_cells
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import checkpoint_sized
from cellworks.plans.skew import aggregate_skew_aware

TIMESTAMP_BYTES = 8


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute row and version counts, fill rate, value sizes and timestamp range per column."""

    def aggregate_versions(df: DataFrame) -> DataFrame:
        return (
            deduplicate_versions(df)
            .groupBy(*COLUMN_KEY)
            .agg(
                F.count("*").alias("versions"),
                F.count_if(F.octet_length("value") == 0).alias("empty"),
                F.max(F.octet_length("value")).alias("longest"),
                F.min("ts").alias("first"),
                F.max("ts").alias("last"),
            )
        )

    total_rows = cells.select(F.count_distinct("row_key")).scalar()
    return (
        aggregate_skew_aware(cells, COLUMN_KEY, aggregate_versions)
        .groupBy("family", "qualifier")
        .agg(
            F.count("*").alias("row_count"),
            F.try_divide(F.count("*"), total_rows).alias("fill_rate"),
            F.sum("versions").alias("version_count"),
            F.sum("empty").alias("empty_count"),
            F.max("longest").cast("long").alias("max_value_bytes"),
            F.min("first").alias("min_ts"),
            F.max("last").alias("max_ts"),
        )
    )


def compute_control_totals(cells: DataFrame) -> DataFrame:
    """Compute row and cell counts, value bytes and latest ``ts`` per column to validate a copy."""
    return cells.groupBy("family", "qualifier").agg(
        F.count_distinct("row_key").alias("row_count"),
        F.count("*").alias("cell_count"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
        F.max("ts").alias("max_ts"),
    )


def rank_rows_by_size(cells: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest rows by the total bytes of their raw cells.

    Counting distinct columns is expensive, so it is done for those rows only.
    """
    sizes = (F.octet_length(name).cast("long") for name in (*COLUMN_KEY, "value"))
    order = [F.desc("total_bytes"), "row_key"]
    largest_rows = checkpoint_sized(
        cells.groupBy("row_key")
        .agg(
            F.count("*").alias("cell_count"),
            F.sum(sum(sizes, F.lit(TIMESTAMP_BYTES))).alias("total_bytes"),
        )
        .orderBy(*order)
        .limit(k)
        .withColumn(
            "size_rank", F.row_number().over(Window.orderBy(*order)).cast("long")
        )
    )
    return (
        lookup_join(cells, largest_rows, ["row_key"])
        .groupBy(*largest_rows.frame.columns)
        .agg(F.count_distinct("family", "qualifier").alias("column_count"))
        .select("row_key", "size_rank", "cell_count", "column_count", "total_bytes")
    )


def find_duplicate_values(cells: DataFrame, columns: Columns) -> DataFrame:
    """Find current values duplicated within a column, which would violate a unique index."""
    return (
        latest_cells(select_columns(cells, columns))
        .groupBy("family", "qualifier", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )
        .where(F.col("row_count") > 1)
    )


def compare_tables(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the cells whose latest version differs between two tables, each with a ``status``.

    A single aggregation resolves versions and pairs both sides, avoiding a full outer join.
    """
    version = F.struct("ts", "value")
    combined = source.select(*COLUMN_KEY, version.alias("source")).unionByName(
        target.select(*COLUMN_KEY, version.alias("target")), allowMissingColumns=True
    )
    source_version = F.col("source")
    target_version = F.col("target")
    status = (
        F.when(target_version.isNull(), "only_source")
        .when(source_version.isNull(), "only_target")
        .when(target_version["ts"] < source_version["ts"], "target_older")
        .when(target_version["ts"] > source_version["ts"], "target_newer")
        .otherwise("value_differs")
    )
    return (
        combined.groupBy(*COLUMN_KEY)
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
        .where(~source_version.eqNullSafe(target_version))
        .select(
            *COLUMN_KEY,
            status.alias("status"),
            source_version["ts"].alias("source_ts"),
            source_version["value"].alias("source_value"),
            target_version["ts"].alias("target_ts"),
            target_version["value"].alias("target_value"),
        )
    )


def find_unmatched_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct cells, of any version, that appear in only one of two tables."""
    combined = left.withColumn("in_left", F.lit(True)).unionByName(
        right.withColumn("in_left", F.lit(False))
    )
    return (
        combined.groupBy(*left.columns)
        .agg(
            F.bool_or("in_left").alias("in_left"),
            F.bool_or(~F.col("in_left")).alias("in_right"),
        )
        .where(F.col("in_left") != F.col("in_right"))
    )
