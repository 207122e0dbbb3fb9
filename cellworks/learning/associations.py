"""A tiled, symmetric positive pointwise mutual information (PPMI) matrix of co-occurring words.

Words are hash-partitioned into blocks, and each tile holds the co-occurrence counts for a pair of
blocks. Counts are shuffled to their tiles once, as packed arrays, so subsequent matrix
multiplications only shuffle vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.matrices import to_list_array, to_numpy_matrix
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import TEXT_ID, TEXT_ID_AND_COPIES, deduplicate_texts
from cellworks.operators.tokens import tokenize_with_positions
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized
from cellworks.plans.tiles import TILE, replicate_to_tiles

PAIRS_PER_TILE = 8_000_000
TOKENS_AT_ONCE = 500_000

# A word's local index within its block takes 16 bits. Blocks are a quarter full on average.
LOCAL_INDEX_BITS = 16
LOCAL_INDEX_RANGE = 1 << LOCAL_INDEX_BITS
WORDS_PER_BLOCK = LOCAL_INDEX_RANGE // 4

_TILE_COUNTS_SCHEMA = "low_block INT, high_block INT, cells BINARY, counts BINARY"


class PpmiMatrix:
    """PPMI matrix over ``vocabulary``, which has columns ``(word, word_no, cnt)``.

    Two words co-occur if they are at most ``window`` in-vocabulary tokens apart and do not
    overlap. Use as a context manager: the tiles are persisted to executor disk until exit.
    """

    def __init__(
        self,
        frame: DataFrame,
        text: str,
        dictionary: Dictionary,
        vocabulary: SizedFrame,
        window: int,
    ):
        parallelism = frame.sparkSession.sparkContext.defaultParallelism
        estimated_pairs = window * (vocabulary.frame.agg(F.sum("cnt")).first()[0] or 0)
        target_tiles = max(estimated_pairs // PAIRS_PER_TILE, parallelism)
        self._blocks = (
            max(math.isqrt(2 * target_tiles), vocabulary.rows // WORDS_PER_BLOCK) + 1
        )
        self._tasks = math.comb(self._blocks + 1, 2)
        block = F.pmod("word_no", F.lit(self._blocks)).cast("int")
        local_index = (
            F.row_number().over(Window.partitionBy(block).orderBy("word_no", "word"))
            - 1
        )
        self._words = checkpoint_sized(
            vocabulary.frame.select(
                "word", "word_no", block.alias("block"), local_index.alias("place")
            )
        )
        self._counts = (
            self._tokens_in_order(frame, text, dictionary)
            .mapInArrow(
                partial(_count_pairs, window, self._blocks), _TILE_COUNTS_SCHEMA
            )
            .repartition(self._tasks, *TILE)
            .sortWithinPartitions(*TILE)
        )

    def __enter__(self) -> PpmiMatrix:
        # Spark only knows a cache's partitioning and sort order once it is materialized.
        self._counts.persist(StorageLevel.DISK_ONLY).count()
        self._sums = checkpoint_sized(
            self._counts.groupBy(*TILE)
            .applyInArrow(_sum_by_word, "block INT, place BIGINT, sum BIGINT")
            .groupBy("block", "place")
            .agg(F.sum("sum").alias("sum"))
            .join(self._words.join_side(), ["block", "place"])
            .drop("word"),
            total=F.sum("sum"),
        )
        return self

    def __exit__(self, *_: object) -> None:
        self._counts.unpersist()

    def times(self, vectors: DataFrame, dimensions: int) -> DataFrame:
        """Multiply the matrix by ``(word_no, vector)`` rows, omitting words with no positive PMI."""
        total = self._sums.figures["total"]

        def multiply(tile: pa.Table, words: pa.Table) -> pa.Table:
            return _multiply_tile(tile, words, total)

        vectors_with_sums = self._sums.frame.join(vectors.hint("merge"), "word_no")
        replicated = replicate_to_tiles(
            vectors_with_sums, F.col("block"), F.lit(self._blocks)
        )
        component_sums = (F.expr(f"sum(vector[{dim}])") for dim in range(dimensions))
        return (
            self._counts.groupBy(*TILE)
            .cogroup(replicated.repartition(self._tasks, *TILE).groupBy(*TILE))
            .applyInArrow(multiply, "word_no BIGINT, vector ARRAY<DOUBLE>")
            .repartition("word_no")
            .groupBy("word_no")
            .agg(F.array(*component_sums).alias("vector"))
        )

    def _tokens_in_order(
        self, frame: DataFrame, text: str, dictionary: Dictionary
    ) -> DataFrame:
        """Return the in-vocabulary tokens, partitioned by text and sorted by position."""
        tokens = tokenize_with_positions(
            deduplicate_texts(frame, text), text, dictionary, TEXT_ID_AND_COPIES
        )
        vocab_tokens = lookup_join(tokens, self._words, ["word"])
        if not (dictionary.is_broadcast and self._words.fits_broadcast):
            vocab_tokens = vocab_tokens.repartition(self._tasks, *TEXT_ID)
        end_pos = (F.col("start_pos") + F.length("word")).alias("end_pos")
        sorted_tokens = vocab_tokens.sortWithinPartitions(
            *TEXT_ID, "start_pos", "word_no"
        )
        return sorted_tokens.select(
            *TEXT_ID_AND_COPIES, "start_pos", end_pos, "block", "place"
        )


def _count_pairs(
    window: int, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences in chunks, carrying over the last ``window`` tokens as left context."""
    buffer, num_tokens, overlap = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_tokens += len(batch)
        if num_tokens >= TOKENS_AT_ONCE:
            tokens = pa.Table.from_batches(buffer)
            yield from _count_chunk_pairs(tokens, overlap, window, blocks)
            tail = tokens.slice(max(num_tokens - window, 0))
            buffer = tail.to_batches()
            num_tokens = len(tail)
            overlap = len(tail)
    if num_tokens > overlap:
        yield from _count_chunk_pairs(
            pa.Table.from_batches(buffer), overlap, window, blocks
        )


def _count_chunk_pairs(
    tokens: pa.Table, overlap: int, window: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed co-occurrence counts per tile.

    Pairs ending in the first ``overlap`` tokens are skipped, as they have already been counted.
    """
    id_high, id_low, copies, start, end, block, local_index = (
        column.to_numpy() for column in tokens.columns
    )
    word_ids = block.astype(np.int64) << LOCAL_INDEX_BITS | local_index
    keys, weights = [word_ids[:0]], [copies[:0]]
    for offset in range(1, window + 1):
        same_text = (id_high[offset:] == id_high[:-offset]) & (
            id_low[offset:] == id_low[:-offset]
        )
        left = np.flatnonzero(same_text & (start[offset:] >= end[:-offset]))
        left = left[left + offset >= overlap]
        left_ids = word_ids[left]
        right_ids = word_ids[left + offset]
        low = np.minimum(left_ids, right_ids)
        high = np.maximum(left_ids, right_ids)
        tile = (low >> LOCAL_INDEX_BITS) * blocks + (high >> LOCAL_INDEX_BITS)
        keys.append(
            (tile << LOCAL_INDEX_BITS | low & (LOCAL_INDEX_RANGE - 1))
            << LOCAL_INDEX_BITS
            | high & (LOCAL_INDEX_RANGE - 1)
        )
        weights.append(copies[left])
    cells, counts = _sum_by_key(np.concatenate(keys), np.concatenate(weights))
    tile_ids = cells >> 2 * LOCAL_INDEX_BITS
    for run_start, run_end in pairwise([*_find_run_starts(tile_ids), len(tile_ids)]):
        block_ids = (
            pa.array([block_id], pa.int32())
            for block_id in divmod(int(tile_ids[run_start]), blocks)
        )
        packed = (
            [cells[run_start:run_end].astype("<u4").tobytes()],
            [counts[run_start:run_end].tobytes()],
        )
        yield pa.record_batch([*block_ids, *packed], [*TILE, "cells", "counts"])


def _sum_by_word(tile: pa.Table) -> pa.Table:
    """Compute each word's marginal co-occurrence count within a tile."""
    *indices_by_axis, counts = _decode_tile(tile)
    marginals = []
    for block_col, local_indices in zip(TILE, indices_by_axis):
        local_indices, sums = _sum_by_key(local_indices, counts)
        block = pa.repeat(tile[block_col][0], len(local_indices))
        marginals.append(
            pa.table(
                {"block": block, "place": local_indices.astype(np.int64), "sum": sums}
            )
        )
    return pa.concat_tables(marginals)


def _multiply_tile(tile: pa.Table, words: pa.Table, total: int) -> pa.Table:
    """Compute the partial products of a tile and its transpose with its blocks' word vectors."""
    empty_result = words.select(["word_no", "vector"]).slice(0, 0)
    if not len(tile) or not len(words):
        return empty_result
    low_words, high_words = (
        words.filter(pc.equal(words["block"], tile[block_col][0])) for block_col in TILE
    )
    if not len(low_words) or not len(high_words):
        return empty_result
    rows, columns, counts = _decode_tile(tile)
    col_order = np.argsort(columns, kind="stable")
    return pa.concat_tables(
        [
            _multiply_ppmi(rows, columns, counts, low_words, high_words, total),
            _multiply_ppmi(
                columns[col_order],
                rows[col_order],
                counts[col_order],
                high_words,
                low_words,
                total,
            ),
        ]
    )


def _multiply_ppmi(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    row_words: pa.Table,
    column_words: pa.Table,
    total: int,
) -> pa.Table:
    """Compute each row's PPMI-weighted sum of column vectors. Entries must be sorted by row."""
    rows = _lookup_word_rows(rows, row_words)
    columns = _lookup_word_rows(columns, column_words)
    row_sums = row_words["sum"].to_numpy()
    column_sums = column_words["sum"].to_numpy()
    lift = counts / row_sums[rows] * total / column_sums[columns]
    valid_indices = np.flatnonzero((lift > 1) & (rows >= 0) & (columns >= 0))
    rows = rows[valid_indices]
    columns = columns[valid_indices]
    ppmi = np.log(lift[valid_indices])
    vectors = to_numpy_matrix(column_words["vector"].combine_chunks())
    row_starts = _find_run_starts(rows)
    product = np.empty((len(row_starts), vectors.shape[1]))
    for row, (start, end) in zip(product, pairwise([*row_starts.tolist(), len(rows)])):
        np.dot(ppmi[start:end], vectors.take(columns[start:end], 0), out=row)
    word_no = row_words["word_no"].take(rows[row_starts])
    return pa.table({"word_no": word_no, "vector": to_list_array(product)})


def _lookup_word_rows(local_indices: np.ndarray, words: pa.Table) -> np.ndarray:
    """Map each local index to its row in ``words``, or -1 if it is missing."""
    index_to_row = np.full(LOCAL_INDEX_RANGE, -1, np.int32)
    index_to_row[words["place"].to_numpy()] = np.arange(len(words))
    return index_to_row[local_indices]


def _decode_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a tile into local row indices, column indices and summed counts, sorted by row."""
    cells, counts = _sum_by_key(
        np.frombuffer(b"".join(tile["cells"].to_pylist()), "<u4"),
        np.frombuffer(b"".join(tile["counts"].to_pylist()), np.int64),
    )
    return (
        (cells >> LOCAL_INDEX_BITS).astype(np.uint16),
        cells.astype(np.uint16),
        counts,
    )


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total weight of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = _find_run_starts(keys)
    return keys[starts], np.add.reduceat(weights[order], starts)


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
