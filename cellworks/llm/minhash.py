"""Word shingles, 8-bit MinHash signatures, and a multi-index for Hamming distance search.

See Li and König, "b-Bit Minwise Hashing", and Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing".
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import xxhash

SYMBOL_BITS = 8
FALSE_NEGATIVE_RATE = 1e-4
_SHINGLE_BATCH_SIZE = 2048
_PROBE_SHIFT = 48
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return all ``size``-word shingles. A shorter text yields one, or none if it has no words."""
    words = split_words(text)
    return set(zip(*(words[start:] for start in range(min(size, len(words))))))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in ``shingle_set``, in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, split_words(text)), np.uint64
    )
    hashes = word_hashes
    for start in range(1, min(size, len(word_hashes))):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 29) * _HASH_MULTIPLIER + word_hashes[
            start:
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_signatures(hash_sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Compute a MinHash signature for each set, with one 8-bit symbol per permutation."""
    multipliers = (
        np.random.default_rng(0).integers(1 << 32, size=(num_perm, 1), dtype=np.uint32)
        | 1
    )
    min_hashes = np.full((len(hash_sets), num_perm), 0xFFFFFFFF, np.uint32)
    for row, hashes in zip(min_hashes, hash_sets):
        hashes32 = (hashes >> 32).astype(np.uint32) | 1
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(row, permuted.min(axis=1), out=row)
    return (
        min_hashes.astype(np.uint64) * _HASH_MULTIPLIER >> (64 - SYMBOL_BITS)
    ).astype(np.uint8)


@dataclass(frozen=True)
class HammingIndex:
    """Generates bucket keys such that any two signatures within ``max_distance`` share a key.

    A signature has ``chunks`` chunks of ``width`` symbols. If every chunk differed in more than
    ``errors`` symbols, the distance would exceed ``max_distance``. So some chunk has at most that
    many mismatches, and one of its probes, which enumerate the symbols to omit, skips them all.
    """

    chunks: int
    width: int
    errors: int = 1

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = FALSE_NEGATIVE_RATE
    ) -> HammingIndex:
        """Return the smallest index that misses at most ``miss_rate`` of pairs at ``similarity``."""
        if not 0.5 <= similarity <= 1:
            raise ValueError("The similarity must be from 0.5 to 1")
        mismatch_prob = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        width = int(1.2 / max(mismatch_prob, 0.15))
        indexes = (cls(num_chunks, width) for num_chunks in count(1))
        return next(
            index
            for index in indexes
            if index._chance_beyond(mismatch_prob) <= miss_rate
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def probes(self) -> np.ndarray:
        """The symbol positions read by each probe."""
        offsets = np.array(
            [*combinations(range(self.width), self.width - self.errors)], np.intp
        )
        return np.concatenate(
            [offsets + chunk * self.width for chunk in range(self.chunks)]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one key per signature and probe: the probe index, then a hash of its symbols."""
        probes = self.probes
        hashes = np.zeros((len(signatures), len(probes)), np.uint64)
        for positions in probes.T:
            hashes = (hashes + signatures[:, positions]) * _HASH_MULTIPLIER
        hashes = (hashes >> (64 - _PROBE_SHIFT)).astype(np.int64)
        return np.arange(len(probes)) << _PROBE_SHIFT | hashes

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=1, dtype=np.int32)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.distances(left, right) <= self.max_distance

    def first_meet_in(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check whether each key is its pair's first shared key, so each pair is reported once."""
        return (left == right)[:, self.probes].all(axis=2).argmax(
            axis=1
        ) == keys >> _PROBE_SHIFT

    def _chance_beyond(self, mismatch_prob: float) -> float:
        n = self.symbols
        distances = range(self.max_distance + 1)
        return 1 - sum(
            math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in distances
        )
