"""Approximate statistics from mergeable sketches, for sizing tables and indexes in advance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.values import in_sample
from cellworks.operators.versions import latest_cells
from cellworks.plans.sizing import checkpoint_sized

# 2 ** 14 HyperLogLog buckets give a relative standard error of 0.8%.
HLL_BITS = 14

# A frequent-items sketch with m counters overcounts by at most 3.5 / m of all items.
FREQUENT_ITEMS_ERROR = 3.5

# Maximum allowed probability that a sample exceeds its error bound.
SAMPLE_FAILURE_PROBABILITY = 1e-9

# Sketches are merged in two levels, so that no task receives one from every input partition.
SKETCHES_PER_MERGE = 1024


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")


def _count_and_sketch(
    df: DataFrame, group_cols: Sequence[str], item: Column
) -> DataFrame:
    """Return each group's exact row ``count`` and a HyperLogLog ``sketch`` of ``item``."""
    # Hash items first because the sketch ignores empty values.
    sketch = F.hll_sketch_agg(F.xxhash64(item), HLL_BITS)
    return (
        df.select("*", _merge_group())
        .groupBy(*group_cols, "merge_group")
        .agg(F.count("*").alias("count"), sketch.alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_vocabulary(tokens: DataFrame, group_col: str) -> DataFrame:
    """Return the exact ``token_count`` and estimated ``distinct_words`` per group and overall.

    ``scope`` is the name of the group column, or ``all``. The overall estimate comes from the union
    of the per-group sketches, so the tokens are read once.
    """
    group_stats = _count_and_sketch(tokens, [group_col], F.col("word"))
    sketches = checkpoint_sized(
        group_stats.withColumnRenamed("count", "token_count")
    ).frame
    overall_stats = sketches.agg(
        F.coalesce(F.sum("token_count"), F.lit(0)).alias("token_count"),
        F.hll_union_agg("sketch").alias("sketch"),
        F.lit("all").alias("scope"),
    )
    return (
        sketches.withColumn("scope", F.lit(group_col))
        .unionByName(overall_stats, allowMissingColumns=True)
        .select(
            "scope",
            group_col,
            "token_count",
            F.hll_sketch_estimate("sketch").alias("distinct_words"),
        )
    )


def estimate_frequent_words(tokens: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all words with relative frequency of at least ``min_support``, and none below half that.

    ``approx_cnt`` never undercounts, and overcounts by less than half of ``min_support`` times
    ``token_count``. Each task keeps a fixed number of counters, regardless of vocabulary size.
    """
    num_counters = F.lit(math.ceil(FREQUENT_ITEMS_ERROR / (min_support / 2)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("word"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    return (
        tokens.select("word", _merge_group())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("count"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("count").alias("token_count"))
        .select(F.inline(top_words).alias("word", "approx_cnt"), "token_count")
        .where(F.col("approx_cnt") / F.col("token_count") >= min_support)
    )


def estimate_cardinality(cells: DataFrame) -> DataFrame:
    """Return each column's exact ``row_count`` and estimated ``distinct_values`` in its latest cells."""
    sketches = _count_and_sketch(
        latest_cells(cells), ["family", "qualifier"], F.col("value")
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "count").alias(
        "distinct_values"
    )
    return sketches.select(
        "family", "qualifier", F.col("count").alias("row_count"), estimate
    )


def estimate_split_keys(
    df: DataFrame, key_col: str, ranges: int, relative_error: float = 0.01
) -> DataFrame:
    """Return ``ranges - 1`` keys that split the distinct keys into ranges of nearly equal size.

    Each ``split_key`` is within ``relative_error``, as a fraction of all keys, of its ideal rank.
    Splits are computed from a hash sample whose size depends only on ``relative_error`` (by the
    Dvoretzky-Kiefer-Wolfowitz inequality), about 107,000 keys for 1%.
    """
    sample_size = math.log(2 / SAMPLE_FAILURE_PROBABILITY) / (2 * relative_error**2)
    keys = checkpoint_sized(
        df.select(key_col), distinct=F.approx_count_distinct(key_col)
    )
    fraction = sample_size / max(sample_size, keys.figures["distinct"])
    sample = keys.frame.where(in_sample(key_col, fraction)).distinct()
    ordered_window = Window.orderBy(key_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.count("*").over(unbounded_window)
    rank = F.row_number().over(ordered_window).cast("long")
    return (
        sample.select(
            F.col(key_col).alias("split_key"),
            (F.floor((rank - 1) * ranges / total) + 1).alias("first_no"),
            F.least(F.floor(rank * ranges / total), F.lit(ranges - 1)).alias("last_no"),
        )
        .where(F.col("first_no") <= F.col("last_no"))
        .select(
            F.explode(F.sequence("first_no", "last_no")).alias("split_no"), "split_key"
        )
    )


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter stored as a ``(block, bits)`` table, so that it scales to any size.

    Each key sets six bits in one 64-bit block. With four keys per block, the false positive rate
    is about 0.4%.
    """

    blocks: DataFrame
    block_count: int

    KEYS_PER_BLOCK = 4
    BITS_PER_KEY = 6

    @classmethod
    def build(cls, df: DataFrame, key_col: str) -> KeyBloomFilter:
        key_count = df.agg(F.approx_count_distinct(key_col)).first()[0]
        block_count = key_count // cls.KEYS_PER_BLOCK + 1
        blocks = df.groupBy(cls._block(key_col, block_count).alias("block"))
        return cls(blocks.agg(F.bit_or(cls._mask(key_col)).alias("bits")), block_count)

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each distinct key with ``maybe_present``; false means it is definitely absent."""
        mask = self._mask(key_col)
        return (
            df.select(key_col)
            .distinct()
            .join(
                self.blocks,
                self._block(key_col, self.block_count) == F.col("block"),
                "left",
            )
            .select(
                key_col,
                F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_present"),
            )
        )

    @staticmethod
    def _block(key_col: str, block_count: int) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(block_count))

    @classmethod
    def _mask(cls, key_col: str) -> Column:
        one = F.lit(1).cast("long")
        bits = (
            F.call_function(
                "shiftleft",
                one,
                F.pmod(F.xxhash64(key_col, F.lit(hash_index)), F.lit(64)).cast("int"),
            )
            for hash_index in range(cls.BITS_PER_KEY)
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
