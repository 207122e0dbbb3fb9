"""Hot key detection and salting for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.plans.sizing import checkpoint_sized, estimated_bytes, shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.cellworks.hotKeyRowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000
TYPICAL_ROW_BYTES = 64
SAMPLES_PER_TASK = 100
SALTS_PER_PARTITION = 8

Transform = Callable[[DataFrame], DataFrame]


class HotKeys:
    """The keys of a table that are too frequent for one task, with the number of salts for each.

    A key is hot if its row count, estimated from a small sample, exceeds both the configured rows
    per task and half of an average shuffle partition. There are thus fewer than two hot keys per
    partition, which bounds the broadcast of their hashes. Detection only affects how rows are
    routed; results are exact whether or not a key is classified as hot.
    """

    def __init__(self, frame: DataFrame, key_cols: Sequence[str]):
        num_partitions = shuffle_partitions(frame.sparkSession)
        rows_per_task = _rows_per_task(frame)
        samples_per_task = min(SAMPLES_PER_TASK, rows_per_task)
        sample = frame.select(*key_cols).sample(
            samples_per_task / rows_per_task, seed=0
        )
        counts = checkpoint_sized(
            sample.groupBy(F.xxhash64(*key_cols).alias("key_hash")).count(),
            total=F.sum("count"),
            most=F.max("count"),
        )
        threshold = max(
            samples_per_task, (counts.figures["total"] or 0) / (2 * num_partitions)
        )
        num_tasks = F.ceil(F.col("count") / samples_per_task)
        num_salts = F.least(
            num_tasks, F.lit(SALTS_PER_PARTITION * num_partitions)
        ).alias("salts")
        self._salts = counts.frame.where(F.col("count") > threshold).select(
            "key_hash", num_salts
        )
        self._same_key = F.xxhash64(*key_cols) == F.col("key_hash")
        self._any = (counts.figures["most"] or 0) > threshold

    def __bool__(self) -> bool:
        return self._any

    def split(self, frame: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``frame`` into rows with a hot key and all other rows."""
        return self._join(frame, "left_semi"), self._join(frame, "left_anti")

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Add a ``salt`` hashed from the row's values and input partition, so retries reproduce it."""
        salt = F.pmod(
            F.xxhash64(*facts.columns, F.spark_partition_id()), F.col("salts")
        )
        return self._with_salts(facts).withColumn("salt", salt).drop("salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``salt`` value of its key."""
        salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        return self._with_salts(lookup).withColumn("salt", salt).drop("salts")

    def _with_salts(self, frame: DataFrame) -> DataFrame:
        return self._join(frame, "left").fillna({"salts": 1}).drop("key_hash")

    def _join(self, frame: DataFrame, how: str) -> DataFrame:
        return frame.join(F.broadcast(self._salts), self._same_key, how)


def find_hot_keys(frame: DataFrame, key_cols: Sequence[str]) -> HotKeys | None:
    """Return the hot keys, or None if there are none. Input that fits in one task is not sampled."""
    if estimated_bytes(frame) <= _rows_per_task(frame) * TYPICAL_ROW_BYTES:
        return None
    return HotKeys(frame, key_cols) or None


def transform_by_skew(
    frame: DataFrame,
    key_cols: Sequence[str],
    hot: Transform,
    rest: Transform = lambda df: df,
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``rest`` to all other rows.

    ``rest`` may process all of a key's rows in one task, which usually needs fewer shuffles. Only
    rows with hot keys incur the cost of the skew-safe plan.
    """
    hot_keys = find_hot_keys(frame, key_cols)
    if not hot_keys:
        return rest(frame)
    hot_rows, other_rows = hot_keys.split(frame)
    return rest(other_rows).unionByName(hot(hot_rows))


def aggregate_skew_aware(
    frame: DataFrame, key_cols: Sequence[str], agg_fn: Transform
) -> DataFrame:
    """Run a chain of aggregations whose grouping keys all include ``key_cols``.

    Non-skewed keys are shuffled once for the whole chain. Hot keys are shuffled at each step, with
    partial aggregation before each shuffle.
    """
    return transform_by_skew(
        frame, key_cols, agg_fn, lambda rest: agg_fn(rest.repartition(*key_cols))
    )


def _rows_per_task(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
