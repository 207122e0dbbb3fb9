"""Shared source, checkpoint and trigger helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellworks.plans.settings import using_defaults, overriding
from cellworks.plans.sizing import checkpoint_sized
from cellworks.sources.filesystem import Location
from cellworks.sources.tables import CellTable
from cellworks.sources.text import ANY_FILE_AGE

# No job drops late data, so state is unbounded. Use RocksDB to keep it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming job.

    Attributes:
        progress_path: shared checkpoint directory for offsets and state. A job restarted with
            the same directory resumes where it stopped.
        interval: processing-time trigger interval, such as ``"1 minute"``. By default the job
            processes all available data and then stops.
    """

    progress_path: str
    interval: str | None = None

    def interval_seconds(self, spark: SparkSession) -> float | None:
        """Return ``interval`` in seconds, as parsed by Spark, or None if it is unset."""
        if not self.interval:
            return None
        end_ts = F.timestamp_millis(F.lit(0)) + F.lit(self.interval).cast("interval")
        return spark.range(1).select(F.unix_millis(end_ts)).first()[0] / 1000

    def start(
        self,
        stream_df: DataFrame,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    ) -> StreamingQuery:
        """Start a streaming query. Session settings are captured at start time."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = configure_sink(stream_df.writeStream).option(
            "checkpointLocation", self.progress_path
        )
        with using_defaults(stream_df.sparkSession, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``write_batch``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            # Spark disables AQE for stateful streams, including their sinks, so re-enable it here.
            with overriding(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df)

        return self.start(
            stream_df,
            lambda writer: writer.outputMode("update").foreachBatch(process_batch),
        )

    def mirror(self, agg_df: DataFrame, table: CellTable) -> StreamingQuery:
        """Sync a table with a streaming aggregate of ``(row_key, family, qualifier, value)`` rows.

        Each micro-batch upserts the aggregates that changed. The upsert is idempotent, so
        replaying a batch after a crash does not double-count.

        Raises:
            FileExistsError: the table is not empty and there is no checkpoint to resume from.
        """

        def upsert_batch(batch_df: DataFrame) -> None:
            # A sorted write reads its input twice, but the stateful operators must run only once.
            updates = checkpoint_sized(batch_df)
            if updates.rows:
                table.upsert(
                    updates.frame.withColumn("ts", F.lit(table.next_ts())),
                    per_column="one",
                )

        table.create_if_absent()
        has_checkpoint = Location(table.spark, f"{self.progress_path}/offsets").exists()
        if table.newest_ts() is not None and not has_checkpoint:
            raise FileExistsError(
                f"{table.name} is not empty, and there is no progress to resume"
            )
        return self.for_each_batch(agg_df, upsert_batch)
