"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots in order, and the vector is added to the posting lists
of the first few. Pairs in a list that share enough pivots are verified by exact cosine similarity.
Lists are partitioned into tiles that emit only link counts and a spanning forest, so pairs are
never shuffled. See Amato and Savino, "Approximate Similarity Search in Metric Spaces Using
Inverted Files".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.llm.batches import Batches, flatten_lists, share, split_lists
from cellworks.operators.links import connected_components, min_reachable_nodes
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized, shuffle_partitions
from cellworks.plans.tiles import TILE, block_count, replicate_to_tiles
from cellworks.plans.workspace import Workspace, workspace

MIN_COSINE = 0.98

_VECTOR_KEY = ["label", "embedding"]
_POSTING_LIST_KEY = ["label", "dimensions", "pivot"]
_SCORES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Attributes:
        described_by: number of nearest pivots in a vector's signature.
        posted_to: number of those pivots whose posting lists include the vector.
        min_shared: minimum number of pivots two signatures must share to form a candidate pair.
        max_pivots: maximum number of rows sampled as pivots. Below this limit, the sample size
            is the square root of the distinct vector count. All rows are still indexed.
        block_rows: approximate number of posting list entries per comparison block.
    """

    described_by: int = 12
    posted_to: int = 4
    min_shared: int = 5
    max_pivots: int = 32_768
    block_rows: int = 512


def find_embedding_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if the index pairs them, their labels and dimensions match, and their
    double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts directly
    linked rows. ``component_id`` is the minimum id in the connected component, and is the id kept.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Identical vectors, including duplicate rows, always link.
    Rows with the same id belong to the same component. Other columns are ignored, and empty input
    produces empty output.
    """
    input_df = vectors.select(F.col("vec_id").cast("long"), *_VECTOR_KEY)
    with workspace(vectors.sparkSession) as scratch:
        valid_df = input_df.where(_is_valid_embedding())
        distinct_vectors = scratch.save(
            valid_df.groupBy(*_VECTOR_KEY)
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        pivots = _choose_pivots(distinct_vectors, min_cosine, index)
        indexed_df = scratch.save(
            _with_nearest_pivots(distinct_vectors.frame, pivots, index)
        ).frame
        matches_df = scratch.save(
            _search_posting_lists(indexed_df, min_cosine, index, scratch)
        ).frame

        link_counts = scratch.save(
            matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        )
        id_to_node_df = lookup_join(valid_df, distinct_vectors, _VECTOR_KEY).drop(
            *_VECTOR_KEY
        )
        id_to_node_df = scratch.save(id_to_node_df).frame
        edges_df = matches_df.select("first_id", "root_id").union(
            id_to_node_df.select("vec_id", "first_id")
        )
        components = connected_components(edges_df).select(
            F.col("high").alias("vec_id"), "low"
        )

        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        degrees_df = (
            lookup_join(id_to_node_df, link_counts, ["node"], "left")
            .select("vec_id", n_links.alias("n_links"))
            .union(input_df.where(~_is_valid_embedding()).select("vec_id", F.lit(0)))
        )
        component_id = F.coalesce("low", "vec_id")
        return checkpoint_sized(
            degrees_df.join(components.join_side(), "vec_id", "left").select(
                "vec_id",
                "n_links",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        ).frame


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return F.coalesce(has_id_and_label & is_finite & is_nonzero, F.lit(False))


def _choose_pivots(
    distinct_vectors: SizedFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample a bounded set of unit-length pivots, each pair over twice the threshold angle apart.

    Otherwise, near-duplicate vectors would rank near-duplicate pivots in arbitrary order.
    """
    sample_size = min(
        max(math.isqrt(distinct_vectors.rows), 4 * index.described_by), index.max_pivots
    )
    hash_bucket = F.pmod(F.xxhash64(*_VECTOR_KEY), F.lit(max(distinct_vectors.rows, 1)))
    sample_df = (
        distinct_vectors.frame.where(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "first_id")
        .limit(sample_size)
    )
    sample = sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    dimensions = int(np.median(np.diff(flatten_lists(sample)[1]))) if len(sample) else 1
    pivots = _normalize_vectors(sample, dimensions).astype(np.float32)
    num_selected = 0
    for candidate in pivots:
        if (pivots[:num_selected] @ candidate < 2 * min_cosine**2 - 1).all():
            pivots[num_selected], num_selected = candidate, num_selected + 1
    return pivots[:num_selected]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    """Add a ``nearest`` column with the ids of each vector's nearest pivots, closest first."""
    broadcast_pivots = share(vectors.sparkSession, pivots)
    top_k = min(index.described_by, len(pivots))
    chunk_size = _SCORES_PER_BATCH // max(pivots.shape) + 1

    def add_nearest_pivots(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                unit_vectors = _normalize_vectors(
                    chunk["embedding"], broadcast_pivots.value.shape[1]
                )
                distances = -unit_vectors.astype(np.float32) @ broadcast_pivots.value.T
                nearest = np.argpartition(distances, top_k - 1)[:, :top_k]
                order = np.take_along_axis(distances, nearest, 1).argsort()
                nearest = np.take_along_axis(nearest, order, 1).astype(np.int32).ravel()
                offsets = np.arange(len(chunk) + 1) * top_k
                yield chunk.append_column("nearest", split_lists(nearest, offsets))

    return vectors.mapInArrow(
        add_nearest_pivots, f"{vectors.schema.toDDL()}, nearest ARRAY<INT>"
    )


def _search_posting_lists(
    indexed_df: DataFrame, min_cosine: float, index: PivotIndex, scratch: Workspace
) -> DataFrame:
    """Return ``(node, first_id, links, root_id)`` for each linked vector in each tile."""
    postings_df = indexed_df.withColumn("dimensions", F.size("embedding")).withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.posted_to))
    )
    list_sizes = scratch.save(
        postings_df.groupBy(*_POSTING_LIST_KEY).count().where(F.col("count") > 1)
    )
    num_blocks = block_count(F.col("count"), index.block_rows)
    candidates_df = lookup_join(postings_df, list_sizes, _POSTING_LIST_KEY)

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("block").combine_chunks(), min_cosine, index)

    return (
        replicate_to_tiles(
            candidates_df, F.pmod(F.xxhash64("node"), num_blocks), num_blocks
        )
        .repartition(
            shuffle_partitions(indexed_df.sparkSession), *_POSTING_LIST_KEY, *TILE
        )
        .groupBy(*_POSTING_LIST_KEY, *TILE)
        .applyInArrow(
            search, "node BIGINT, first_id BIGINT, links BIGINT, root_id BIGINT"
        )
    )


def _search_tile(tile: pa.Table, min_cosine: float, index: PivotIndex) -> pa.Table:
    tile_key = tile.select(["pivot", "dimensions", *TILE]).slice(0, 1).to_pylist()[0]
    block_ids = tile["block"].to_numpy()
    row_indices = np.arange(len(tile))
    left, right = (row_indices[block_ids == tile_key[side]] for side in TILE)
    nearest = flatten_lists(tile["nearest"].chunk(0))[0].reshape(len(tile), -1)

    # Assign each pair to its shared posting list with the lowest pivot id to avoid double counting.
    posting_pivots = nearest[:, : index.posted_to]
    in_earlier_list = (
        _count_shared_pivots(
            np.where(posting_pivots < tile_key["pivot"], posting_pivots, -1),
            left,
            right,
        )
        > 0
    )
    has_min_overlap = _count_shared_pivots(nearest, left, right) >= min(
        index.min_shared, nearest.shape[1]
    )
    candidates = has_min_overlap & ~in_earlier_list & (left[:, None] < right)

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]
    unit_vectors = _normalize_vectors(
        tile["embedding"].chunk(0), tile_key["dimensions"]
    )
    src, dst = np.nonzero(
        candidates & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
    )
    src, dst = left[src], right[dst]

    copies = tile["copies"].to_numpy()
    ids = tile["first_id"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    result = {
        "node": tile["node"],
        "first_id": ids,
        "links": link_counts.astype(np.int64),
        "root_id": ids[min_reachable_nodes(src, dst, len(tile))],
    }
    return pa.table(result).filter(link_counts > 0)


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, ignoring entries of -1."""
    pivot_ids, inverse = np.unique(pivots, return_inverse=True)
    inverse = inverse.reshape(pivots.shape)
    membership = np.zeros((len(pivot_ids), len(right)), np.uint8)
    membership[inverse[right], np.arange(len(right))[:, None]] = 1
    membership[pivot_ids < 0] = 0
    return membership[inverse[left]].sum(axis=1, dtype=np.uint8)


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions`` components, then L2-normalize them."""
    values, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    if (sizes == dimensions).all():
        matrix = values.astype(np.float64).reshape(-1, dimensions)
    else:
        indices = np.minimum(
            offsets[:-1, None] + np.arange(dimensions), len(values) - 1
        )
        matrix = np.where(
            np.arange(dimensions) < sizes[:, None],
            values[indices].astype(np.float64),
            0,
        )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
