"""A fixed-size cache from short words to short binary values, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cellworks.llm.batches import flatten_bytes, sizes_to_offsets, split_bytes

KEY_BYTES = 24
VALUE_BYTES = 40

_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Slots store the full word, so collisions never cause false hits. Entries whose word or value
    is too long for a slot are recomputed on every lookup. A pickled copy starts empty.
    """

    def __init__(self, n_slots: int):
        self._slots = np.zeros((n_slots, KEY_BYTES + VALUE_BYTES), np.uint8)

    def __reduce__(self) -> tuple:
        return type(self), (len(self._slots),)

    def answers(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the binary value for each binary word, calling ``compute`` on cache misses."""
        keys = _pad_values(words, KEY_BYTES)
        hashes = keys.view(np.uint64) @ _HASH_MULTIPLIERS
        slot_ids = (
            ((hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[0] >> 32) % len(self._slots)
        ).astype(np.intp)
        cached = self._slots.take(slot_ids, 0)
        key_mismatch = cached[:, :KEY_BYTES].view(np.uint64) != keys.view(np.uint64)
        misses = np.flatnonzero(key_mismatch.any(axis=1))
        computed = compute(words.take(misses))
        self._remember(
            slot_ids[misses], keys[misses], _pad_values(computed, VALUE_BYTES)
        )
        result_indices = np.arange(len(words))
        result_indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([_unpad_values(cached[:, KEY_BYTES:]), computed]).take(
            result_indices
        )

    def _remember(
        self, slot_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero(
            (keys[:, -1] < KEY_BYTES) & (values[:, -1] < VALUE_BYTES)
        )
        unique_slots, first_indices = np.unique(slot_ids[cacheable], return_index=True)
        self._slots[unique_slots] = np.hstack([keys, values])[cacheable[first_indices]]


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Zero-pad values to ``width`` bytes; the last byte is the length, or ``width`` on overflow."""
    data, offsets = flatten_bytes(values)
    sizes = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    rows *= _prefix_mask(sizes, width)
    rows[:, -1] = sizes
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    sizes = rows[:, -1]
    return split_bytes(
        rows[_prefix_mask(sizes, rows.shape[1])], sizes_to_offsets(sizes)
    )


def _prefix_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask in which row ``i`` has its first ``sizes[i]`` elements set."""
    return np.tri(width + 1, width, -1, bool).take(sizes, 0)
