"""Jobs that process a tree of text files, grouped by top-level directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.plans.sizing import checkpoint_sized, ensure_parallelism
from cellworks.sources.filesystem import Location
from cellworks.sources.text import BYTE_ORDER_MARK, escape_leading_bom, read_lines


def count_words_per_folder(
    spark: SparkSession, root: str, dictionary: Dictionary
) -> DataFrame:
    """Count words per top-level ``folder``, which is empty for files directly under the root."""
    lines = _read_lines_by_folder(spark, root).select("folder", "line")
    return word_count(ensure_parallelism(lines), "line", dictionary, by=["folder"])


def merge_text_files(spark: SparkSession, root: str, output_path: str) -> DataFrame:
    """Compact small files into a few large, valid UTF-8 files per top-level directory.

    Returns ``source_files``, ``line_count`` and ``bytes_written`` per directory. Opening the small
    files dominates the cost, so they are read only once. Spark's rebalance hint sizes the output
    files by splitting skewed partitions and coalescing small ones. Fails if the output exists.
    """
    with Location(spark, output_path).creating() as staging_dir:
        rebalanced = _read_lines_by_folder(spark, root).hint("rebalance", "folder")
        lines = checkpoint_sized(
            rebalanced.withColumn("row", F.monotonically_increasing_id())
        ).frame
        _arrange_for_write(lines).write.partitionBy("folder").text(str(staging_dir))
    return lines.groupBy("folder").agg(
        F.count_distinct("file_path").alias("source_files"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("bytes_written"),
    )


def _arrange_for_write(lines: DataFrame) -> DataFrame:
    """Return ``(folder, line)`` in write order, escaping any BOM that would start an output file.

    Each task writes one file per directory. At most one row per output file is broadcast.
    """
    bom_row_id = F.when(F.col("line").startswith(BYTE_ORDER_MARK), F.col("row"))
    first_rows_with_bom = (
        lines.withColumn("task", F.spark_partition_id())
        .groupBy("task", "folder")
        .agg(
            F.min("row").alias("row"),
            (F.min("row") == F.min(bom_row_id)).alias("opens_file"),
        )
        .where("opens_file")
    )
    return (
        lines.join(
            F.broadcast(first_rows_with_bom.select("row", "opens_file")), "row", "left"
        )
        .sortWithinPartitions("folder", "row")
        .select(
            "folder",
            escape_leading_bom(F.col("line"), F.col("opens_file")).alias("line"),
        )
    )


def _read_lines_by_folder(spark: SparkSession, root: str) -> DataFrame:
    folder = F.regexp_extract("file_path", r"\A([^/]*+)/", 1)
    return read_lines(spark, root).withColumn("folder", folder)
