"""Utilities for passing text from Arrow to NumPy in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.values import decode_utf8

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fixed-size model with its code. Each worker loads it once for all tasks."""
    return spark.sparkContext.broadcast(_PickleWithSource(model))


class _PickleWithSource:
    """Wrapper that unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(decode_utf8(F.col("text")), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", by_length: bool = False
) -> Batches:
    """Split batches into slices holding about ``SLICE_BYTES`` of a text or list column.

    Rows are never split, so a long text can produce an oversized slice. With ``by_length``, rows
    are bucketed by length, which suits algorithms that process all texts in lockstep.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
        order = np.argsort(sizes, kind="stable") if by_length else np.arange(len(sizes))
        for start, end in pairwise(run_bounds(np.cumsum(sizes[order]) // SLICE_BYTES)):
            yield (
                batch.take(order[start:end])
                if by_length
                else batch.slice(start, end - start)
            )


def apply_to_text(
    spark: SparkSession, analyse: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``analyse`` to the ``text`` column as an Arrow UDF, in slices bucketed by length."""
    broadcast_fn = share(spark, analyse)

    @F.arrow_udf(result_type)
    def analyse_udf(texts: pa.Array) -> pa.Array:
        indexed_batch = pa.record_batch({"text": texts, "row": np.arange(len(texts))})
        row_indices, results = [], []
        for batch in slice_batches([indexed_batch], by_length=True):
            row_indices.append(batch["row"].to_numpy())
            results.append(broadcast_fn.value(batch["text"].to_pylist()))
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))

    # Mark as nondeterministic so the optimizer does not rerun the UDF in every filter on it.
    return analyse_udf.asNondeterministic()(text_or_empty())


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch so that no group spans two batches. Input must be sorted by non-null ``keys``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch, *keys)[-2]
        if last_group_start or (
            pending and any(batch[k][0] != pending[0][k][0] for k in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Yield one batch per group. Input must be sorted by non-null ``keys``."""
    for batch in align_batches_to_groups(batches, *keys):
        for start, end in pairwise(group_bounds(batch, *keys)):
            yield batch.slice(start, end - start)


def group_bounds(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    return run_bounds(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    sizes = sizes if isinstance(sizes, np.ndarray) else np.fromiter(sizes, np.int64)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the given element offsets, without copying it."""
    offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def split_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each enclosed by newlines, and their start offsets."""
    joined = "\n".join(["", *texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(len(text) + 1 for text in texts) + 1
