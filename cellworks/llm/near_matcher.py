"""Executor-side steps of near-deduplication, implemented as Arrow batch transformations."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash

from cellworks.llm.batches import (
    Batches,
    group_bounds,
    flatten_bytes,
    slice_batches,
    align_batches_to_groups,
)
from cellworks.llm.minhash import (
    HammingIndex,
    shingle_hashes,
    shingle_set,
    compute_signatures,
)
from cellworks.operators.links import min_reachable_nodes
from cellworks.plans.tiles import TILE

SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, set_digest BINARY, signature BINARY"
POSTING_SCHEMA = "key BIGINT, doc_id BIGINT"
EDGE_SCHEMA = "low BIGINT, high BIGINT"
BLOCK_PAIR_SCHEMA = "block BIGINT, partner BIGINT, doc_ids ARRAY<BIGINT>"

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHashMatcher:
    shingle_words: int
    similarity: Fraction
    index: HammingIndex

    def sketch(self, texts: Batches) -> Batches:
        """Compute MinHash sketches (``SKETCH_SCHEMA``) from ``(doc_id, text)`` rows."""
        for batch in slice_batches(texts):
            hash_sets = [
                shingle_hashes(text, self.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in hash_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in hash_sets
                    ],
                    "signature": [
                        bytes(row)
                        for row in compute_signatures(hash_sets, self.index.symbols)
                    ],
                }
            )

    def post(self, signatures: Batches) -> Batches:
        """Build index postings (``POSTING_SCHEMA``) from ``(doc_id, signature)`` rows."""
        for batch in signatures:
            keys = self.index.keys(self._matrix(batch["signature"]))
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_ids})

    def distances(self, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(self.index.distances(self._matrix(left), self._matrix(right)))

    def arrange_meetings(self, tiles: Batches) -> Batches:
        """Find cross-group pairs of close signatures in sorted tiles of index buckets.

        Individual pairs are not emitted. The output (``BLOCK_PAIR_SCHEMA``) only lists which
        documents in a ``text_block`` have a candidate match in the partner block.
        """
        for batch in align_batches_to_groups(tiles, "key", *TILE):
            left, right = self._close_rows(batch)
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            doc_ids = batch["doc_id"].to_numpy()
            blocks = batch["text_block"].to_numpy()
            candidates = pa.table(
                {"block": blocks[src], "partner": blocks[dst], "id": doc_ids[src]}
            )
            grouped = candidates.group_by(["block", "partner"], use_threads=False)
            block_pairs = grouped.aggregate([("id", "distinct")])
            yield from block_pairs.rename_columns(
                {"id_distinct": "doc_ids"}
            ).to_batches()

    def confirm(self, tiles: Batches) -> Batches:
        """Compare texts in sorted tiles and yield ``EDGE_SCHEMA`` edges spanning matched groups."""
        for batch in align_batches_to_groups(tiles, *TILE):
            group, block, *tile_blocks = (
                batch[name].to_numpy() for name in ("group", "block", *TILE)
            )
            rows = np.arange(len(batch))
            bounds = group_bounds(batch, *TILE)
            edges = []
            for tile in np.split(rows, bounds[1:-1]):
                left, right = (
                    tile[block[tile] == tile_block[tile]] for tile_block in tile_blocks
                )
                left_idx, right_idx = self._similar(
                    *(batch["text"].take(side) for side in (left, right))
                )
                edges.append(
                    _spanning_forest(group[left[left_idx]], group[right[right_idx]])
                )
            yield pa.record_batch([*np.concatenate(edges, axis=1)], ["low", "high"])

    def _close_rows(self, tiles: pa.RecordBatch) -> np.ndarray:
        """Return candidate row index pairs by comparing rows of a tile at increasing offsets."""
        columns = ("key", "group", "block", *TILE)
        key, group, block, low_block, high_block = (
            tiles[name].to_numpy() for name in columns
        )
        signatures = self._matrix(tiles["signature"])
        bounds = group_bounds(tiles, "key", *TILE)
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        is_diagonal = low_block == high_block
        rows = np.arange(len(tiles))
        pairs = [np.empty((2, 0), np.intp)]
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < tile_end[rows]]
            is_tile_pair = is_diagonal[rows] | (block[rows] != block[rows + offset])
            left = rows[is_tile_pair & (group[rows] != group[rows + offset])]
            left = left[
                self.index.are_close(signatures[left], signatures[left + offset])
            ]
            if len(left):
                pair_signatures = (signatures[left], signatures[left + offset])
                left = left[self.index.first_meet_in(key[left], *pair_signatures)]
                pairs.append(np.stack([left, left + offset]))
        return np.concatenate(pairs, axis=1)

    def _similar(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of text pairs whose exact Jaccard similarity meets the threshold."""
        shingle_ids = defaultdict(count().__next__)

        def encode_shingles(text: bytes) -> np.ndarray:
            shingles = shingle_set(text, self.shingle_words)
            return np.fromiter(
                map(shingle_ids.__getitem__, shingles), np.intp, len(shingles)
            )

        sides = [[*map(encode_shingles, texts.to_pylist())] for texts in (left, right)]
        intersection = _intersection_sizes(*sides, len(shingle_ids))
        union = (
            np.add.outer(*([len(members) for members in side] for side in sides))
            - intersection
        )
        is_similar = (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )
        return np.nonzero(is_similar & (intersection > 0))

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return flatten_bytes(signatures)[0].reshape(-1, self.index.symbols)


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], vocab_size: int
) -> np.ndarray:
    """Compute pairwise intersection sizes for sets of integers below ``vocab_size``.

    Indicator matrices are multiplied in column chunks to bound memory use.
    """

    def build_indicator(sets: list[np.ndarray], start: int, width: int) -> np.ndarray:
        matrix = np.zeros((len(sets), width), np.float32)
        for row, members in zip(matrix, sets):
            row[members[(start <= members) & (members < start + width)] - start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    width = min(_MAX_MATRIX_CELLS // (len(left) + len(right)), vocab_size) + 1
    for start in range(0, vocab_size, width):
        sizes += (
            build_indicator(left, start, width) @ build_indicator(right, start, width).T
        ).astype(np.int64)
    return sizes


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce the edges to a forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[min_reachable_nodes(*np.split(endpoints, 2), len(nodes))]
    return np.stack([roots, nodes])[:, roots != nodes]
