import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.llm import packing, queries
from cellworks.llm.packing_plan import PackingPattern, plan_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    add_conflicting_columns,
)
from tests.support import frame, rows, read_table_rows


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def expected_pieces(ids, capacity):
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [
        (chunk_index, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for chunk_index, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def count_contiguous_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.just(10**12)))
def test_plan_assigns_each_chunk_once(histogram):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(histogram)


def test_plan_prefers_exact_fit_of_up_to_three_chunks_over_best_fit():
    histogram = {100: 2, 90: 1, 10: 1, 61: 3, 20: 3, 19: 3, 55: 1, 15: 3, 47: 1, 8: 1}
    assert plan_sequences(histogram, 100) == [
        PackingPattern((100,), 2),
        PackingPattern((90, 10), 1),
        PackingPattern((61, 20, 19), 3),
        PackingPattern((55, 15, 15, 15), 1),
        PackingPattern((47, 8), 1),
    ]


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 11
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, 100)) == 9


def test_plan_fills_capacity_left_by_long_chunks_before_adding_sequences():
    assert (
        sum(pattern.repeats for pattern in plan_sequences({51: 3, 40: 1, 30: 2}, 100))
        == 3
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(
    spark, codec, ids_of, either_plan
):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(30, "twice")] * 2,
        (31, " a" * 63),
    ]
    docs = add_conflicting_columns(documents(spark, records), "length", "tokens")
    chunks = add_conflicting_columns(
        packing.chunk_documents(docs, codec, 0, 64), "lane", "row", "offset"
    )
    packed = packing.pack(chunks, 64)
    assert rows(packed.drop("sequence_id", "offset")) == sort_records(
        (doc_id, *chunk, "clash", "clash")
        for doc_id, text in records
        for chunk in expected_pieces([*ids_of(text), 0], 64)
    )
    packed_rows = packed.collect()
    sequences = packing.assemble_sequences(packed).orderBy("sequence_id").collect()
    assert count_contiguous_sequences(packed_rows, 64) == len(sequences)
    for chunk in packed_rows:
        assert (
            sequences[chunk.sequence_id]
            .tokens[4 * chunk.offset :]
            .startswith(chunk.tokens)
        )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        rows(packing.pack(packing.chunk_documents(documents(spark, []), codec, 0)))
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(
            frame(spark, [(1, 0, length)], "doc_id BIGINT, piece INT, length INT"), 8
        )


def test_query_packs_all_chunks_with_near_optimal_sequence_count(
    spark, medium_dir, ids_of
):
    packed_rows = queries.packed_sequences(spark, medium_dir).collect()
    assert sort_records(row[:5] for row in packed_rows) == sort_records(
        (doc["doc_id"], chunk_index, start, length, zlib.crc32(tokens))
        for doc in read_table_rows(medium_dir, "documents")
        for chunk_index, start, length, tokens in expected_pieces(
            [*ids_of(doc["text"]), 0], 2048
        )
    )
    lengths = [row.length for row in packed_rows]
    num_sequences = count_contiguous_sequences(packed_rows, 2048)
    assert num_sequences <= best_fit_decreasing(lengths, 2048)
    assert num_sequences <= math.ceil(sum(lengths) / 2048) + 1
