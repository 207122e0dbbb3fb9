"""Bin packing of chunks into sequences, using only the histogram of chunk lengths.

The cost depends on the sequence length rather than the number of chunks: each combination that
fills a sequence is repeated as often as its scarcest length allows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """An ordered combination of chunk lengths, used for ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every chunk in a ``{length: count}`` histogram.

    Starting from the longest chunk, fill the remaining space exactly with up to three other
    chunks, falling back to best fit for chunks with no exact fit. When short chunks are scarce,
    skipping triples or pairs can save a sequence, so those plans are also evaluated.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")
    plans = (
        _plan_patterns(Counter(histogram), capacity, max_complements)
        for max_complements in (3, 2, 1)
    )
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _plan_patterns(
    available: Counter[int], capacity: int, max_complements: int
) -> list[PackingPattern]:
    """Build a plan, packing chunks over half the capacity first as each needs its own sequence."""
    patterns = []
    complement_index = _ComplementIndex(available)
    longest_first = sorted(available, reverse=True)

    def add_pattern(lengths: tuple[int, ...]) -> None:
        required = Counter(lengths)
        repeats = min(available[length] // count for length, count in required.items())
        if repeats:
            patterns.append(PackingPattern(lengths, repeats))
            available.subtract(
                {length: count * repeats for length, count in required.items()}
            )

    for _, tier in groupby(longest_first, lambda length: 2 * length > capacity):
        tier_lengths = list(tier)
        for first_length in tier_lengths:
            exact_fits = complement_index.summing_to(
                capacity - first_length, max_complements
            )
            while (
                available[first_length]
                and (complements := next(exact_fits, None)) is not None
            ):
                add_pattern((first_length, *complements))
        for first_length in tier_lengths:
            while available[first_length]:
                add_pattern(_best_fit(first_length, available, capacity))
    return patterns


class _ComplementIndex:
    """A hash index from a target sum to the available lengths that add up to it.

    Single lengths are looked up directly in the remaining counts. Pairs are computed lazily,
    cached per sum, and permanently evicted once either length is exhausted. Triples combine a
    single length with a pair for the remaining sum.
    """

    def __init__(self, available: Counter[int]):
        self._stock = available
        self._lengths = sorted(available)
        self._pairs: dict[int, list[int]] = {}

    def summing_to(self, total: int, max_complements: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to ``max_complements`` lengths that sum to ``total``.

        Combinations with fewer, more balanced lengths come first, to conserve short chunks.
        """
        if not total:
            yield ()
        if self._stock[total]:
            yield (total,)
        if max_complements >= 2:
            yield from self._pairs_for(total)
        if max_complements >= 3:
            yield from self._triples_for(total)

    def _triples_for(self, total: int) -> Iterator[tuple[int, int, int]]:
        for longest in self._between(-(-total // 3), total - 1):
            for pair in self._pairs_for(total - longest):
                if pair[0] > longest or not self._stock[longest]:
                    break
                yield (longest, *pair)

    def _pairs_for(self, total: int) -> Iterator[tuple[int, int]]:
        candidates = self._pairs.get(total)
        if candidates is None:
            candidates = self._between(-(-total // 2), total)
        available = self._stock
        self._pairs[total] = [
            longer
            for longer in candidates
            if available[longer] and available.get(total - longer)
        ]
        return ((longer, total - longer) for longer in self._pairs[total])

    def _between(self, lower: int, upper: int) -> list[int]:
        start = bisect_left(self._lengths, lower)
        end = bisect_left(self._lengths, upper)
        return [length for length in self._lengths[start:end] if self._stock[length]]


def _best_fit(
    first_length: int, available: Counter[int], capacity: int
) -> tuple[int, ...]:
    """Fill one sequence greedily, always taking the longest available chunk that fits."""
    lengths, free_space = [], capacity
    for length in range(first_length, 0, -1):
        if length <= free_space and available.get(length):
            count = min(available[length], free_space // length)
            lengths += [length] * count
            free_space -= length * count
    return tuple(lengths)
