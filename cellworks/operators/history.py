"""Change history of cells as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.columns import COLUMN_KEY
from cellworks.operators.versions import deduplicate_versions
from cellworks.plans.skew import transform_by_skew


def build_value_history(cells: DataFrame, bucket_bits: int = 18) -> DataFrame:
    """Return one row per period during which a column's value was unchanged.

    A period runs from ``valid_from`` up to ``valid_to``, which is null for the current period.
    ``versions`` is the number of consecutive versions merged into it.

    No single task processes all versions of a hot column. They are first merged within time
    buckets of ``2 ** bucket_bits`` milliseconds, which hold at most one version per millisecond.
    Only the first and last period of each bucket are then merged across buckets.
    """

    def merge_single_stage(df: DataFrame) -> DataFrame:
        return _merge_adjacent_periods(_to_open_periods(df.repartition(*COLUMN_KEY)))

    def merge_two_stage(df: DataFrame) -> DataFrame:
        bucket_periods = _merge_adjacent_periods(
            _to_open_periods(df), F.shiftright("valid_from", bucket_bits)
        )
        is_interior = ~F.col("is_first") & F.col("valid_to").isNotNull()
        return _merge_adjacent_periods(
            bucket_periods, F.when(is_interior, F.col("valid_from"))
        )

    return transform_by_skew(
        cells, COLUMN_KEY, hot=merge_two_stage, rest=merge_single_stage
    ).drop("is_first")


def _to_open_periods(cells: DataFrame) -> DataFrame:
    return deduplicate_versions(cells).select(
        *COLUMN_KEY,
        F.col("ts").alias("valid_from"),
        F.lit(None).cast("long").alias("valid_to"),
        "value",
        F.lit(1).alias("versions"),
    )


def _merge_adjacent_periods(
    periods: DataFrame, block: Column | None = None
) -> DataFrame:
    """Close open periods and merge adjacent periods with equal values within each block."""
    window = Window.partitionBy(*COLUMN_KEY, "block").orderBy("valid_from")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = F.lag("valid_to").over(window)
    is_continuation = previous_end.isNull() & F.lag("value").over(window).eqNullSafe(
        F.col("value")
    )
    period_starts = (
        periods.withColumn("block", F.lit(block))
        .withColumns(
            {
                "continues": is_continuation,
                "previous_end": F.coalesce(previous_end, "valid_from"),
                "versions_before": F.sum("versions").over(running_window)
                - F.col("versions"),
                "block_versions": F.sum("versions").over(block_window),
                "block_end": F.last("valid_to").over(block_window),
            }
        )
        .where(~F.col("continues"))
    )
    cumulative_versions = F.coalesce(
        F.lead("versions_before").over(window), "block_versions"
    )
    return period_starts.select(
        *COLUMN_KEY,
        "valid_from",
        F.coalesce(F.lead("previous_end").over(window), "block_end").alias("valid_to"),
        "value",
        (cumulative_versions - F.col("versions_before")).alias("versions"),
        (F.col("versions_before") == 0).alias("is_first"),
    )
