"""DataFrame size metrics for choosing between broadcast and shuffle joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cellworks.plans.scratch import ensure_checkpoint_dir
from cellworks.plans.settings import overriding

BROADCAST_LIMIT_SETTING = "spark.cellworks.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
FIELD_BYTES = 8

# Approximate minimum bytes for Spark to start another task, in a scan and after a shuffle.
MIN_SCAN_TASK_BYTES = 8 << 20
MIN_SHUFFLE_TASK_BYTES = 1 << 20

# Tokenization expands stored text about 100x, which Spark's task sizing does not account for.
TEXT_BYTES_PER_TASK_SETTING = "spark.cellworks.textBytesPerTask"
DEFAULT_TEXT_BYTES_PER_TASK = 4 << 20
MAX_TEXT_TASKS = 20_000

_MAX_SIZE_ESTIMATE = 1 << 1024
_UNKNOWN_SIZE = (1 << 63) - 1
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with the metrics observed while it was written."""

    frame: DataFrame
    rows: int
    size_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, or a sort-merge hint otherwise."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def select(self, *columns: Column | str) -> SizedFrame:
        """Rename or drop columns, or add fixed-width ones; the size remains an upper bound."""
        frame = self.frame.select(*columns)
        num_added_cols = max(0, len(frame.columns) - len(self.frame.columns))
        size_bytes = self.size_bytes + self.rows * num_added_cols * FIELD_BYTES
        return replace(self, frame=frame, size_bytes=size_bytes)

    def where(self, condition: Column | str) -> SizedFrame:
        """Filter rows; the measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def checkpoint_sized(frame: DataFrame, **metrics: Column) -> SizedFrame:
    """Checkpoint ``frame`` to the shared directory, measuring its size in the same pass.

    ``metrics`` are additional aggregates, such as a loop's convergence check. The checkpoint
    truncates the lineage and survives executor loss.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return save_with_metrics(frame, _checkpoint_with_bounded_estimate, metrics)


def save_with_metrics(
    frame: DataFrame,
    save_fn: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> SizedFrame:
    """Materialize ``frame`` with ``save_fn``, observing its size and ``metrics`` in the same pass."""
    observation = Observation()
    saved = save_fn(
        frame.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(_struct_bytes(F.col, frame.schema)).alias("size_bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = dict(observation.get)
    return SizedFrame(
        saved, observed.pop("rows"), observed.pop("size_bytes") or 0, observed
    )


def estimated_bytes(frame: DataFrame) -> int:
    """Return Spark's estimate from file sizes. It runs no job and suits tuning, but is not a bound."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(frame: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small input across all cores before CPU-heavy work.

    A few megabytes would otherwise produce only a few tasks. Input large enough to saturate the
    cluster is returned unchanged. Pass ``key_cols`` if the next step groups by them, to avoid a
    second shuffle.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    task_bytes = MIN_SHUFFLE_TASK_BYTES if key_cols else MIN_SCAN_TASK_BYTES
    return (
        frame.repartition(num_cores, *key_cols)
        if estimated_bytes(frame) < num_cores * task_bytes
        else frame
    )


def repartition_by_keys(frame: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` before CPU-heavy work; small input still gets one task per core."""
    repartitioned = ensure_parallelism(frame, *key_cols)
    return frame.repartition(*key_cols) if repartitioned is frame else repartitioned


def estimate_text_tasks(frame: DataFrame) -> int | None:
    """Return the task count for tokenizing ``frame``'s input files, or None if one per core suffices.

    The count is capped at ``MAX_TEXT_TASKS`` or ``spark.sql.shuffle.partitions``, whichever is larger.
    """
    spark = frame.sparkSession
    task_bytes = int(
        spark.conf.get(TEXT_BYTES_PER_TASK_SETTING, str(DEFAULT_TEXT_BYTES_PER_TASK))
    )
    num_tasks = min(
        _input_file_bytes(frame) // task_bytes,
        max(MAX_TEXT_TASKS, shuffle_partitions(spark)),
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def text_sized_shuffles(frame: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set shuffle partitions from ``estimate_text_tasks`` and disable AQE coalescing."""
    num_tasks = estimate_text_tasks(frame)
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overriding(frame.sparkSession, settings if num_tasks else {})


def has_fixed_shuffles(spark: SparkSession, min_tasks: int) -> bool:
    """Return whether every shuffle is guaranteed to be read by at least ``min_tasks`` tasks."""
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )
    return not coalesce_enabled and shuffle_partitions(spark) >= min_tasks


def _input_file_bytes(frame: DataFrame) -> int:
    """Return the size of ``frame``'s input files. Unlike a plan estimate, joins do not inflate it."""
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    sizes = {
        int(leaf.stats().sizeInBytes())
        for leaf in sources
        if "Relation" in leaf.nodeName()
    }
    return sum(sizes - {_UNKNOWN_SIZE})


def _checkpoint_with_bounded_estimate(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and reset its size estimate if it exceeds ``_MAX_SIZE_ESTIMATE``.

    A checkpoint inherits its plan's estimate, and every join multiplies estimates. In a long loop
    the number of digits would double with each iteration until the arithmetic stalls planning.
    """
    checkpointed = frame.checkpoint()
    spark = frame.sparkSession
    if estimated_bytes(checkpointed) <= _MAX_SIZE_ESTIMATE:
        return checkpointed
    java_rdd = checkpointed._jdf.javaRDD()
    schema = checkpointed._jdf.schema()
    return DataFrame(spark._jsparkSession.createDataFrame(java_rdd, schema), spark)


def _struct_bytes(get_field: Callable[[str], Column], schema: StructType) -> Column:
    variable_width_fields = (
        f for f in schema if isinstance(f.dataType, _VARIABLE_WIDTH_TYPES)
    )
    content_sizes = (
        _content_bytes(get_field(f.name), f.dataType) for f in variable_width_fields
    )
    return sum(content_sizes, F.lit(FIELD_BYTES * (len(schema) + 1)))


def _content_bytes(value: Column, data_type: DataType) -> Column:
    """Return the size of a value in bytes, excluding its fixed-width field."""
    if not isinstance(data_type, _VARIABLE_WIDTH_TYPES):
        return F.lit(0)
    if isinstance(data_type, StructType):
        return _struct_bytes(value.getField, data_type)
    if isinstance(data_type, ArrayType):
        item_sizes = F.transform(
            value, lambda item: _content_bytes(item, data_type.elementType)
        )
        size = F.aggregate(item_sizes, F.lit(0), lambda acc, x: acc + x + FIELD_BYTES)
    else:
        size = F.octet_length(value)
    return F.coalesce(size, F.lit(0))
