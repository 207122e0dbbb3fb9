"""Line deduplication before tokenizing, with a partitioning that later steps can reuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.plans.sizing import (
    has_fixed_shuffles,
    repartition_by_keys,
    ensure_parallelism,
    estimate_text_tasks,
)
from cellworks.plans.skew import transform_by_skew

LINE_KEY = ("file_id", "byte_offset")

# A block is 256 kB of one file. Grouping by LINE_IN_BLOCK reuses the distinct_lines partitioning.
BLOCK_BITS = 18
LINE_IN_BLOCK = ("file_id", "block", "byte_offset")

# A 128-bit hash identifies a text. The collision probability for 10 ** 13 texts is 10 ** -13.
TEXT_ID = ("id_high", "id_low")
TEXT_ID_AND_COPIES = (*TEXT_ID, "copies")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``(file_id, byte_offset)`` and add a ``block`` column.

    The result is partitioned by block. Tokens can thus be regrouped per line without a shuffle,
    and per-file sums benefit from partial aggregation, while a huge file still spreads over many
    tasks. The amount of text per task stays roughly constant regardless of input size.
    """
    pre_deduped = transform_by_skew(
        lines, LINE_KEY, hot=lambda df: df.dropDuplicates(LINE_KEY)
    )
    blocks = pre_deduped.withColumn("block", F.shiftright("byte_offset", BLOCK_BITS))
    num_tasks = estimate_text_tasks(lines)
    keys = ("file_id", "block")
    partitioned = (
        blocks.repartition(num_tasks, *keys)
        if num_tasks
        else repartition_by_keys(blocks, *keys)
    )
    return partitioned.dropDuplicates(LINE_IN_BLOCK)


def deduplicate_texts(
    df: DataFrame, text_col: str, copies: Column | int = 1
) -> DataFrame:
    """Return each distinct non-null text with its ``copies`` count and the ``TEXT_ID`` columns.

    The result is partitioned by that id, so rows that are later exploded from a text can be
    grouped by it again without another shuffle, and without keeping the text column. The amount
    of text per task stays roughly constant regardless of input size.
    """
    hashes = {name: F.xxhash64(F.lit(name), text_col) for name in TEXT_ID}
    texts = df.where(F.col(text_col).isNotNull()).withColumns(hashes)
    num_tasks = estimate_text_tasks(df)
    deduped = (
        (texts if num_tasks else ensure_parallelism(texts, *TEXT_ID))
        .groupBy(*TEXT_ID)
        .agg(F.first(text_col).alias(text_col), F.sum(F.lit(copies)).alias("copies"))
    )
    if not num_tasks or has_fixed_shuffles(df.sparkSession, num_tasks):
        return deduped
    return deduped.repartition(num_tasks, *TEXT_ID)
