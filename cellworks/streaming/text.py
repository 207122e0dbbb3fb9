"""Streaming text jobs. Counts are kept in the state store, so batches never read the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellworks.functions.columns import PAYLOAD_COLUMN
from cellworks.functions.text import LATIN, TokenRules
from cellworks.functions.values import utc_day
from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import LINE_KEY
from cellworks.sources.datasets import COMPRESSION
from cellworks.sources.tables import CellTable
from cellworks.streaming.runner import StreamRun

DAY_FAMILY = "day"


def maintain_word_counts(
    lines: DataFrame,
    dictionary: Dictionary,
    table: CellTable,
    run_config: StreamRun,
    token_rules: TokenRules = LATIN,
) -> StreamingQuery:
    """Maintain a table of running word counts over the stream's ``line`` column."""
    counts = word_count(lines, "line", dictionary, spelling=token_rules)
    return run_config.mirror(
        _to_count_cells(counts, PAYLOAD_COLUMN.family, F.lit(PAYLOAD_COLUMN.qualifier)),
        table,
    )


def maintain_daily_counts(
    lines: DataFrame, dictionary: Dictionary, table: CellTable, run_config: StreamRun
) -> StreamingQuery:
    """Maintain counts with one row per word and one ``day:yyyy-MM-dd`` column per event date.

    Lines are deduplicated however far apart they arrive, and late lines always update their
    day's counts. This rules out a watermark, so state retains a 16-byte key per line.
    """
    dated_lines = lines.where(
        F.col("written_at").isNotNull() & F.col("line").isNotNull()
    ).select(
        "file_id", "byte_offset", "line", utc_day("written_at").alias("written_day")
    )
    counts = word_count(
        dated_lines.dropDuplicates(LINE_KEY), "line", dictionary, by=["written_day"]
    )
    return run_config.mirror(
        _to_count_cells(counts, DAY_FAMILY, F.col("written_day")), table
    )


def read_daily_counts(table: CellTable) -> DataFrame:
    """Read ``maintain_daily_counts`` output as ``(written_day, word, cnt)`` rows."""
    return table.read_latest().select(
        F.col("qualifier").alias("written_day"),
        F.col("row_key").alias("word"),
        F.col("value").cast("long").alias("cnt"),
    )


def ingest_lines(
    lines: DataFrame, table_path: str, run_config: StreamRun
) -> StreamingQuery:
    """Append a stream of lines to a Parquet table with exactly-once semantics.

    The table's commit log hides files from uncommitted batches.
    """
    options = {"path": table_path, "compression": COMPRESSION}
    return run_config.start(
        lines, lambda writer: writer.format("parquet").options(**options)
    )


def read_ingested_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ``(file_path, line)`` rows committed by ``ingest_lines``."""
    return spark.read.schema("file_path STRING, line STRING").parquet(table_path)


def _to_count_cells(counts: DataFrame, family: str, qualifier: Column) -> DataFrame:
    return counts.select(
        F.col("word").alias("row_key"),
        F.lit(family).alias("family"),
        qualifier.alias("qualifier"),
        F.col("cnt").cast("string").alias("value"),
    )
