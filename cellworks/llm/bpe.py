"""Distributed BPE encoding by tree concatenation, and decoding.

Long texts are split recursively at the midpoint, regardless of token boundaries, and the leaves are
encoded in separate tasks. Adjacent nodes are then merged bottom-up. Tokens near a split point may
be wrong, so a window around it is re-encoded, doubling in size until its outer tokens match those
from encoding each side separately.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.llm.batches import (
    Batches,
    iter_groups,
    select_id_and_text,
    flatten_lists,
    sizes_to_offsets,
    share,
    slice_batches,
    split_lists,
)
from cellworks.llm.codec import BpeCodec
from cellworks.plans.sizing import ensure_parallelism

LEAF_CHARS = 32_768
MIN_MATCHING_TOKENS = 16

_LEAF_SCHEMA = "doc_id BIGINT, tree STRING, leaf BIGINT, text STRING"
_ENCODED_LEAF_SCHEMA = (
    "doc_id BIGINT, tree STRING, leaf BIGINT, count BIGINT, ids ARRAY<INT>"
)
_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"


def encode(
    docs: DataFrame,
    codec: BpeCodec,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, identical to encoding its ``text`` in one pass.

    Texts of up to ``leaf_chars`` characters are encoded map-side; only the leaves of longer texts
    are shuffled. Setting ``decoded`` also applies ``decode``, without needing a second Python
    worker per task.

    Null and empty texts produce empty ``ids``. Duplicate rows and rows with a null or duplicate
    ``doc_id`` are preserved. Other columns are ignored, and empty input produces empty output.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character")
    broadcast_codec = share(docs.sparkSession, codec)
    texts = select_id_and_text(docs)

    def map_to_output(
        df: DataFrame, transform: Callable[[Batches, BpeCodec], Batches]
    ) -> DataFrame:
        def process_partition(batches: Batches) -> Batches:
            encoded = transform(batches, broadcast_codec.value)
            return (
                _decode_batches(encoded, broadcast_codec.value) if decoded else encoded
            )

        return df.mapInArrow(
            process_partition,
            f"{_ENCODED_SCHEMA}, text STRING" if decoded else _ENCODED_SCHEMA,
        )

    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    tree_key = F.concat_ws(":", "doc_id", F.sha2("text", 256)).alias("tree")
    leaves = (
        texts.where(is_long)
        .select("doc_id", tree_key, "text")
        .mapInArrow(
            lambda batches: _split_into_leaves(batches, leaf_chars), _LEAF_SCHEMA
        )
        .groupBy("doc_id", "tree", "leaf", "text")
        .count()
        .mapInArrow(
            lambda batches: _encode_batches(batches, broadcast_codec.value),
            _ENCODED_LEAF_SCHEMA,
        )
        .repartition("tree")
        .sortWithinPartitions("tree", "leaf")
    )
    return map_to_output(
        ensure_parallelism(texts.where(~is_long)), _encode_batches
    ).union(map_to_output(leaves, _merge_leaves))


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. Special tokens are kept.

    Null or empty ``ids`` produce an empty string, null and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD. All rows and all other columns are preserved.
    """
    broadcast_codec = share(encoded.sparkSession, codec)
    encoded = encoded.drop("text")
    schema = encoded.withColumn("text", F.lit("")).schema
    return encoded.mapInArrow(
        lambda batches: _decode_batches(batches, broadcast_codec.value), schema
    )


def concat_token_ids(
    left: np.ndarray, right: np.ndarray, codec: BpeCodec
) -> np.ndarray:
    """Concatenate the token ids of two adjacent texts, re-encoding around the boundary."""
    radius = 2 * MIN_MATCHING_TOKENS
    while True:
        start = max(len(left) - radius, 0)
        end = min(radius, len(right))
        while start > 0 and _is_utf8_continuation(left, start, codec):
            start -= 1
        while end < len(right) and _is_utf8_continuation(right, end, codec):
            end += 1
        window = np.concatenate([left[start:], right[:end]])
        reencoded = codec.encode_text(codec.spell(window)[0].tobytes().decode())
        head = slice(MIN_MATCHING_TOKENS)
        tail = slice(-MIN_MATCHING_TOKENS, None)
        left_matches = start == 0 or np.array_equal(reencoded[head], window[head])
        right_matches = end == len(right) or np.array_equal(
            reencoded[tail], window[tail]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], reencoded, right[end:]])
        radius *= 2


def _is_utf8_continuation(ids: np.ndarray, index: int, codec: BpeCodec) -> bool:
    first_byte = codec.spell(ids[index : index + 1])[0][0]
    return first_byte & 0xC0 == 0x80


def _split_into_leaves(batches: Batches, leaf_chars: int) -> Batches:
    def split_text(text: str) -> list[str]:
        middle = len(text) // 2
        is_leaf = len(text) <= leaf_chars
        return (
            [text] if is_leaf else split_text(text[:middle]) + split_text(text[middle:])
        )

    for batch in slice_batches(batches):
        trees = [split_text(text) for text in batch["text"].to_pylist()]
        leaf_counts = np.array([len(leaves) for leaves in trees])
        row_indices = np.repeat(np.arange(len(trees)), leaf_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "tree": batch["tree"].take(row_indices),
                "leaf": np.arange(len(row_indices))
                - sizes_to_offsets(leaf_counts)[row_indices],
                "text": [leaf for leaves in trees for leaf in leaves],
            }
        )


def _encode_batches(batches: Batches, codec: BpeCodec) -> Batches:
    for batch in slice_batches(batches):
        ids = split_lists(*codec.encode(batch["text"]))
        yield batch.drop_columns("text").append_column("ids", ids)


def _decode_batches(batches: Batches, codec: BpeCodec) -> Batches:
    for batch in slice_batches(batches, "ids"):
        texts = codec.decode(*flatten_lists(batch["ids"]))
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _merge_leaves(batches: Batches, codec: BpeCodec) -> Batches:
    def merge_nodes(nodes: list[np.ndarray]) -> np.ndarray:
        middle = len(nodes) // 2
        if not middle:
            return nodes[0]
        return concat_token_ids(
            merge_nodes(nodes[:middle]), merge_nodes(nodes[middle:]), codec
        )

    for tree in iter_groups(batches, "tree"):
        ids, offsets = flatten_lists(tree["ids"])
        merged_ids = merge_nodes(np.split(ids, offsets[1:-1]))
        row = {
            "doc_id": tree["doc_id"][:1],
            "ids": split_lists(merged_ids, sizes_to_offsets([len(merged_ids)])),
        }
        yield from repeat(pa.record_batch(row), tree["count"][0].as_py())
