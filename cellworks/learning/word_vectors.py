"""Word vectors from co-occurrence counts, with nearest neighbour search.

The vectors factorize the positive pointwise mutual information (PPMI) matrix (Levy and Goldberg,
"Neural Word Embedding as Implicit Matrix Factorization"). The corpus is only used to compute
counts, so the model does not depend on how it is partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.functions.matrices import to_list_array, to_numpy_matrix
from cellworks.learning.associations import PpmiMatrix
from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.plans.joins import lookup_join
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.sizing import SizedFrame, checkpoint_sized, repartition_by_keys
from cellworks.plans.tiles import TILE, block_count, replicate_to_tiles

POWER_ITERATIONS = 3
WORDS_PER_BUCKET = 512

# Enough hash tables are used for two vectors at this angle to collide with this probability.
NEIGHBOUR_ANGLE = math.pi / 4
NEIGHBOUR_RECALL = 0.95

_WORD_BATCH_SIZE = 64
_RELATED_SCHEMA = "word STRING, related_word STRING, similarity DOUBLE"
_RELATED_ARROW_SCHEMA = pa.schema(
    {"word": pa.string(), "related_word": pa.string(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized word vectors, stored as ``(word, vector)`` rows."""

    table: SizedFrame
    dimensions: int

    def closest(
        self, k: int = 10, words_per_bucket: int = WORDS_PER_BUCKET
    ) -> DataFrame:
        """Find each word's ``k`` approximate nearest neighbours by cosine ``similarity``.

        Words are first bucketed by random-hyperplane locality-sensitive hashing (LSH). The recall
        target only holds within ``NEIGHBOUR_ANGLE``, so words with fewer than ``k`` matches within
        that angle fall back to brute-force search. All comparisons run in tiles of bounded size.
        The search is exact if the vocabulary fits in one bucket.
        """
        num_bits = max(
            math.ceil(math.log2(max(self.table.rows, 1) / words_per_bucket)), 0
        )
        rows_per_block = 4 * words_per_bucket
        neighbours = _rank_top_k(self._search_buckets(k, num_bits, rows_per_block), k)
        if not num_bits:
            return neighbours
        neighbours = checkpoint_sized(neighbours).frame
        is_within_angle = F.col("similarity") >= math.cos(NEIGHBOUR_ANGLE)
        resolved_words = neighbours.where(
            (F.col("related_rank") == k) & is_within_angle
        )
        fallback_words = checkpoint_sized(
            self.table.frame.join(resolved_words, "word", "left_anti")
        )
        if not fallback_words.rows:
            return neighbours
        exact_neighbours = _rank_top_k(
            self._search_all(fallback_words, k, rows_per_block), k
        )
        return lookup_join(
            neighbours, fallback_words.select("word"), ["word"], "left_anti"
        ).unionByName(exact_neighbours)

    def _search_buckets(self, k: int, num_bits: int, rows_per_block: int) -> DataFrame:
        """Find nearest neighbours per LSH bucket, comparing all pairs regardless of bucket size."""
        collision_prob = (1 - NEIGHBOUR_ANGLE / math.pi) ** num_bits
        num_tables = (
            math.ceil(math.log(1 - NEIGHBOUR_RECALL, 1 - collision_prob))
            if num_bits
            else 1
        )
        hyperplanes = np.random.default_rng(0).normal(
            size=(self.dimensions, num_tables, num_bits)
        )

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            sign_bits = np.tensordot(to_numpy_matrix(vectors), hyperplanes, 1) > 0
            return to_list_array(
                sign_bits @ (1 << np.arange(num_bits))
                + (np.arange(num_tables) << num_bits)
            )

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile.sort_by("word"), k)

        buckets = F.explode(F.arrow_udf(hash_vectors, "array<bigint>")("vector"))
        hashed = self.table.frame.withColumn("bucket", buckets)
        num_blocks = block_count(F.count("*"), rows_per_block).alias("blocks")
        blocks_per_bucket = checkpoint_sized(hashed.groupBy("bucket").agg(num_blocks))
        block = F.pmod(F.xxhash64("bucket", "word"), "blocks")
        replicated = replicate_to_tiles(
            lookup_join(hashed, blocks_per_bucket, ["bucket"]), block, F.col("blocks")
        )
        return (
            repartition_by_keys(replicated, "bucket", *TILE)
            .groupBy("bucket", *TILE)
            .applyInArrow(search, _RELATED_SCHEMA)
            .repartition("word")
            .groupBy("word", "related_word")
            .agg(F.max("similarity").alias("similarity"))
        )

    def _search_all(
        self, queries: SizedFrame, k: int, rows_per_block: int
    ) -> DataFrame:
        """Find each query word's nearest neighbours in every vocabulary block by brute force."""

        def assign_block(side: SizedFrame) -> Column:
            return F.pmod(
                F.xxhash64("word"), block_count(F.lit(side.rows), rows_per_block)
            )

        def explode_blocks(side: SizedFrame) -> Column:
            return F.explode(
                F.sequence(F.lit(0), block_count(F.lit(side.rows), rows_per_block) - 1)
            )

        def search(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("word")
            return _find_nearest_neighbours(
                tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), k
            )

        query_df = queries.frame.select(
            "word",
            "vector",
            F.lit(True),
            assign_block(queries),
            explode_blocks(self.table),
        )
        candidate_df = self.table.frame.select(
            "word",
            "vector",
            F.lit(False),
            explode_blocks(queries),
            assign_block(self.table),
        )
        tiles = query_df.union(candidate_df).toDF(
            "word", "vector", "asks", "own_block", "other_block"
        )
        return (
            repartition_by_keys(tiles, "own_block", "other_block")
            .groupBy("own_block", "other_block")
            .applyInArrow(search, _RELATED_SCHEMA)
        )


def learn_word_vectors(
    df: DataFrame,
    text_col: str,
    dictionary: Dictionary,
    dimensions: int = 64,
    window: int = 5,
    min_count: int = 10,
    seed: int = 0,
) -> WordVectors:
    """Learn a vector for each multi-character word that occurs at least ``min_count`` times.

    A word that never co-occurs with another such word has no context and gets no vector. The model
    stays distributed; only ``dimensions`` x ``dimensions`` matrices are collected to the driver.
    """
    vocabulary = checkpoint_sized(
        word_count(df, text_col, dictionary)
        .where((F.col("cnt") >= min_count) & (F.length("word") > 1))
        .withColumn("word_no", F.xxhash64("word"))
    )
    with PpmiMatrix(df, text_col, dictionary, vocabulary, window) as ppmi_matrix:
        factors = _randomized_svd(ppmi_matrix, vocabulary.frame, dimensions, seed)

    def l2_normalize(vectors: pa.Array) -> pa.Array:
        matrix = to_numpy_matrix(vectors)
        return to_list_array(
            matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
        )

    vectors = factors.join(vocabulary.join_side(), "word_no").select(
        "word", F.arrow_udf(l2_normalize, "array<double>")("vector").alias("vector")
    )
    return WordVectors(checkpoint_sized(vectors), dimensions)


def _randomized_svd(
    ppmi_matrix: PpmiMatrix, vocabulary: DataFrame, dimensions: int, seed: int
) -> DataFrame:
    """Compute the leading singular vectors, scaled by the square roots of the singular values.

    Uses randomized subspace iteration. Each matrix product is re-orthonormalized using the
    eigendecomposition of its small Gram matrix.
    """
    sums = (F.expr(f"sum(value * vector[{dim}])") for dim in range(dimensions))
    weighted_sum = F.array(*sums).alias("vector")
    dim_indices = F.sequence(F.lit(1), F.lit(dimensions))
    random_vector = F.transform(
        dim_indices, lambda dim: F.xxhash64(F.lit(seed), "word_no", dim) / 2.0**63
    )
    basis = vocabulary.select("word_no", random_vector.alias("vector"))
    for _ in range(POWER_ITERATIONS):
        product = checkpoint_sized(
            ppmi_matrix.times(checkpoint_sized(basis).frame, dimensions)
        )
        components = product.frame.select(
            "vector", F.posexplode("vector").alias("place", "value")
        )
        gram = np.zeros((dimensions, dimensions))
        for index, row in components.groupBy("place").agg(weighted_sum).collect():
            gram[index] = row
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        singular_values = np.sqrt(
            np.where(eigenvalues > eigenvalues.max() * 1e-12, eigenvalues, np.inf)
        )
        basis = _transform_vectors(product.frame, eigenvectors / singular_values)
    return _transform_vectors(product.frame, eigenvectors / np.sqrt(singular_values))


def _transform_vectors(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply_by_matrix(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_numpy_matrix(vectors) @ matrix)

    return df.withColumn(
        "vector", F.arrow_udf(multiply_by_matrix, "array<double>")("vector")
    )


def _rank_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    order = [F.desc("similarity"), "related_word"]
    ranked = top_k_per_group(neighbours, ["word"], order, k, "related_rank")
    return ranked.select("word", "related_rank", "related_word", "similarity")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find each word's ``k`` nearest neighbours in the other block (its own on a diagonal tile)."""
    low, high = (
        tile.filter(pc.equal(tile["block"], tile[block_col])) for block_col in TILE
    )
    if tile["low_block"][0] == tile["high_block"][0]:
        return _find_nearest_neighbours(low, low, k)
    return pa.concat_tables(
        [_find_nearest_neighbours(low, high, k), _find_nearest_neighbours(high, low, k)]
    )


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return the ``k`` most similar candidates for each query word, excluding self-matches.

    Ties are broken by row order in ``candidates``.
    """
    if not len(queries) or not len(candidates):
        return _RELATED_ARROW_SCHEMA.empty_table()
    query_vectors, candidate_vectors = (
        to_numpy_matrix(side["vector"].combine_chunks())
        for side in (queries, candidates)
    )
    self_indices = (
        pc.index_in(queries["word"], candidates["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    nearest = np.empty((len(queries), k), np.intp)
    similarity = np.empty((len(queries), k))
    for start in range(0, len(queries), _WORD_BATCH_SIZE):
        batch = slice(start, start + _WORD_BATCH_SIZE)
        scores = query_vectors[batch] @ candidate_vectors.T
        has_self_match = self_indices[batch] >= 0
        scores[has_self_match, self_indices[batch][has_self_match]] = -np.inf
        for rank in range(k):
            nearest[batch, rank] = scores.argmax(axis=1)
            best_indices = (np.arange(len(scores)), nearest[batch, rank])
            similarity[batch, rank], scores[best_indices] = (
                scores[best_indices],
                -np.inf,
            )
    valid_indices = np.nonzero(np.isfinite(similarity))
    columns = [
        queries["word"].take(valid_indices[0]),
        candidates["word"].take(nearest[valid_indices]),
        similarity[valid_indices],
    ]
    return pa.table(columns, schema=_RELATED_ARROW_SCHEMA)
