"""Pack documents densely into fixed-length training sequences, splitting only oversized ones.

Only the histogram of chunk lengths is collected to the driver. The resulting packing plan defines
a numbered list of slots for each length. Chunks of that length are ranked in parallel and joined
to their slots by rank.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.llm.batches import (
    Batches,
    select_id_and_text,
    sizes_to_offsets,
    share,
    slice_batches,
    split_bytes,
)
from cellworks.llm.codec import BpeCodec
from cellworks.llm.packing_plan import PackingPattern, plan_sequences
from cellworks.plans.sizing import (
    checkpoint_sized,
    shuffle_partitions,
    ensure_parallelism,
)

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, tokens BINARY"
_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "each",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, codec: BpeCodec, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it into chunks that fit a sequence.

    Returns ``(doc_id, piece, start, length, tokens)``, where ``piece`` is the chunk index and
    ``tokens`` holds little-endian 32-bit ids. Every chunk after a document's first has exactly
    ``capacity`` ids. Null or empty text produces only ``end_id``. Duplicate rows and null ids are
    chunked like any other row; other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    shared_codec = share(docs.sparkSession, codec)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            token_ids, offsets = shared_codec.value.encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            )
            chunk_ends = (
                offsets[doc_idx + 1]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            bounds = np.concatenate([[0], chunk_ends])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_idx],
                    "length": np.diff(bounds),
                    "tokens": split_bytes(token_ids, bounds).cast(pa.binary()),
                }
            )

    return ensure_parallelism(select_id_and_text(docs)).mapInArrow(
        chunk_batches, _PIECE_SCHEMA
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for rows with ``(doc_id, piece, length)``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row is assigned
    exactly once, including duplicate rows and null ids, and other columns are preserved. Chunks
    of equal length are ordered by a hash of their id, so the result is deterministic. Empty input
    produces empty output.

    Raises:
        ValueError: If a length is null, less than 1 or greater than ``capacity``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark))
    ).alias("lane")
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    salted = checkpoint_sized(
        chunks.select(length, salt, F.struct("*").alias("row"))
    ).frame
    bucket_counts = checkpoint_sized(salted.groupBy("length", "lane").count()).frame

    histogram = bucket_counts.groupBy(F.least("length", F.lit(capacity + 1))).agg(
        F.sum("count")
    )
    slots = _slots(plan_sequences(dict(histogram.collect()), capacity))

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.withColumn("place", F.row_number().over(bucket_window)).join(
        bucket_counts.select(
            "length", "lane", (cumulative_count - F.col("count")).alias("earlier")
        ),
        ["length", "lane"],
    )
    rank = F.col("earlier") + F.col("place") - 1
    join_condition = (F.col("length") == F.col("slot_length")) & rank.between(
        F.col("first_rank"), F.col("end_rank") - 1
    )
    return (
        ranked.join(F.broadcast(spark.createDataFrame(slots)), join_condition)
        .withColumn("nth", rank - F.col("first_rank"))
        .select(
            "row.*",
            F.expr("first_sequence + nth div each").alias("sequence_id"),
            F.expr("first_offset + nth % each * slot_length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``tokens`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _slots(patterns: list[PackingPattern]) -> pa.Table:
    """Build the slot table: one row per run of equal lengths in a pattern, with its rank range.

    Each pattern nearly exhausts one length, so there are only a few patterns per possible length
    regardless of the number of chunks. This bounds the size of the broadcast.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(lengths):
            run_size = len(list(run))
            first_rank = assigned_counts[length]
            assigned_counts[length] += run_size * repeats
            values = (
                length,
                first_rank,
                assigned_counts[length],
                sequence_id,
                run_size,
                offset,
            )
            rows.append(dict(zip(_SLOT_FIELDS, values)))
            offset += run_size * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )
