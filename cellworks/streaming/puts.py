"""Streaming jobs over a put log. Results are unaffected by out-of-order or duplicate delivery."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellworks.functions.columns import Columns
from cellworks.functions.values import HOUR_MILLIS, floor_millis
from cellworks.jobs.live_index import LiveIndex
from cellworks.jobs.tables import apply_puts
from cellworks.operators.puts import cell_count
from cellworks.sources.datasets import Dataset
from cellworks.sources.tables import CellTable
from cellworks.streaming.runner import StreamRun

BURST_FAMILY = "burst"
_BURST_METRICS_SCHEMA = "put_count BIGINT, cell_count BIGINT"


def maintain_replica(
    puts: DataFrame,
    replica: CellTable,
    quarantine: Dataset,
    families: Collection[str] | None,
    run_config: StreamRun,
) -> StreamingQuery:
    """Apply each micro-batch of puts to ``replica``, routing invalid puts to ``quarantine``."""
    return run_config.for_each_batch(
        puts, lambda batch_df: apply_puts(batch_df, replica, quarantine, families)
    )


def maintain_index(
    puts: DataFrame,
    table: CellTable,
    columns: Columns,
    index: CellTable,
    families: Collection[str] | None,
    run_config: StreamRun,
) -> StreamingQuery:
    """Apply each micro-batch of puts to a table, keeping its index on ``columns`` in sync."""
    live_index = LiveIndex(
        table, columns, index, f"{run_config.progress_path}/indexed-values"
    )
    return run_config.for_each_batch(
        puts, lambda batch_df: live_index.apply_puts(batch_df, families)
    )


def detect_bursts(
    puts: DataFrame, table: CellTable, run_config: StreamRun, min_puts: int = 5
) -> StreamingQuery:
    """Record every UTC hour in which a row key received at least ``min_puts`` distinct puts.

    Metrics are stored as JSON under the same row key, in the column ``burst:<hour_start>``.
    Late puts still update their hourly window, so every put id is retained in state.
    """
    bursts = (
        puts.where(F.length("row_key") > 0)
        .select(
            "put_id",
            "row_key",
            floor_millis("arrived_at", HOUR_MILLIS).alias("hour_start"),
            cell_count().alias("cells"),
        )
        .dropDuplicates(["put_id"])
        .groupBy("row_key", "hour_start")
        .agg(F.count("*").alias("put_count"), F.sum("cells").alias("cell_count"))
        .where(F.col("put_count") >= min_puts)
    )
    burst_cells = bursts.select(
        "row_key",
        F.lit(BURST_FAMILY).alias("family"),
        F.col("hour_start").cast("string").alias("qualifier"),
        F.to_json(F.struct("put_count", "cell_count")).alias("value"),
    )
    return run_config.mirror(burst_cells, table)


def read_bursts(table: CellTable) -> DataFrame:
    """Read ``detect_bursts`` output as ``(row_key, hour_start, put_count, cell_count)`` rows."""
    return (
        table.read_latest()
        .withColumn("figures", F.from_json("value", _BURST_METRICS_SCHEMA))
        .select(
            "row_key", F.col("qualifier").cast("long").alias("hour_start"), "figures.*"
        )
    )
