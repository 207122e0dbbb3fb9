"""Batched point reads and range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.operators.versions import latest_cells
from cellworks.plans.joins import (
    fan_out_join,
    filter_requested_keys,
    push_down_prefix_filter,
)
from cellworks.plans.sizing import checkpoint_sized

# A bound sorts before an equal key. The request id lets equal bounds spread over partitions.
_POINT_ORDER = ("past_the_end", "point", "is_key", "request_id", "is_start")


def get_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest cells of the requested row for each ``(request_id, row_key)``."""
    lookups = checkpoint_sized(requests.select("request_id", "row_key"))
    matched = filter_requested_keys(
        push_down_prefix_filter(cells, "row_key", lookups, "row_key"),
        lookups,
        ["row_key"],
    )
    return fan_out_join(latest_cells(matched), lookups, ["row_key"])


def count_in_ranges(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute ``key_count``, ``first_key`` and ``last_key`` for each key range.

    ``keys`` has one distinct ``key`` per row. ``ranges`` has a unique ``request_id``, an inclusive
    ``start`` and an exclusive ``stop``; a null or empty bound leaves that side unbounded.

    To avoid a range join, bounds and keys are sorted together and each count is the difference
    of two ranks, so a wide range costs no more than a narrow one.
    """
    bounds = _rank_bounds(_sort_into_blocks(keys, ranges))
    bound_stats = F.struct("keys_before", "key_before", "key_after")
    key_count = F.col("stop.keys_before") - F.col("start.keys_before")
    return (
        bounds.groupBy("request_id")
        .agg(
            F.max(F.when(F.col("is_start"), bound_stats)).alias("start"),
            F.max(F.when(~F.col("is_start"), bound_stats)).alias("stop"),
        )
        .select(
            "request_id",
            F.greatest(key_count, F.lit(0)).alias("key_count"),
            F.when(key_count > 0, F.col("start.key_after")).alias("first_key"),
            F.when(key_count > 0, F.col("stop.key_before")).alias("last_key"),
        )
    )


def _sort_into_blocks(keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range-partition keys and bounds into numbered blocks; checkpoint to fix their boundaries."""
    empty_key = F.lit("").cast(keys.schema["key"].dataType)
    bound = F.when(F.col("is_start"), F.col("start")).otherwise(F.col("stop"))
    bounds = (
        ranges.withColumn("is_start", F.explode(F.lit([True, False])))
        .select("request_id", "is_start", F.coalesce(bound, empty_key).alias("point"))
        .withColumns(
            {
                "past_the_end": ~F.col("is_start") & (F.length("point") == 0),
                "is_key": F.lit(False),
            }
        )
    )
    points = keys.select(
        F.col("key").alias("point"),
        F.lit(False).alias("past_the_end"),
        F.lit(True).alias("is_key"),
    ).unionByName(bounds, allowMissingColumns=True)
    blocks = points.repartitionByRange(*_POINT_ORDER).withColumn(
        "block", F.spark_partition_id()
    )
    return checkpoint_sized(blocks).frame


def _rank_bounds(points: DataFrame) -> DataFrame:
    """Annotate each bound with the number of preceding keys and the nearest key on either side."""
    key = F.when(F.col("is_key"), F.col("point"))
    preceding_rows = (Window.unboundedPreceding, -1)
    lower_blocks = Window.orderBy("block").rowsBetween(*preceding_rows)
    higher_blocks = Window.orderBy(F.desc("block")).rowsBetween(*preceding_rows)
    block_stats = checkpoint_sized(
        points.groupBy("block")
        .agg(
            F.count(key).alias("keys"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
        )
        .select(
            "block",
            F.coalesce(F.sum("keys").over(lower_blocks), F.lit(0)).alias(
                "keys_below_block"
            ),
            F.max("greatest").over(lower_blocks).alias("key_below_block"),
            F.min("least").over(higher_blocks).alias("key_above_block"),
        )
    )
    block_window = Window.partitionBy("block")
    preceding_window = block_window.orderBy(*_POINT_ORDER).rowsBetween(*preceding_rows)
    following_window = block_window.orderBy(*map(F.desc, _POINT_ORDER)).rowsBetween(
        *preceding_rows
    )
    return (
        points.withColumns(
            {
                "keys_before": F.count(key).over(preceding_window),
                "key_before": F.max(key).over(preceding_window),
                "key_after": F.min(key).over(following_window),
            }
        )
        .where(~F.col("is_key"))
        .join(block_stats.join_side(), "block")
        .select(
            "request_id",
            "is_start",
            (F.col("keys_before") + F.col("keys_below_block")).alias("keys_before"),
            F.coalesce("key_before", "key_below_block").alias("key_before"),
            F.coalesce("key_after", "key_above_block").alias("key_after"),
        )
    )
