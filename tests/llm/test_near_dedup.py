import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellworks.llm import queries
from cellworks.llm.minhash import (
    HammingIndex,
    shingle_hashes,
    shingle_set,
    compute_signatures,
)
from cellworks.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    connected_components,
    sort_records,
    random_prose,
    add_conflicting_columns,
)
from tests.support import rows, read_table_rows


def shingles(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {" ".join(words[start : start + size]) for start in starts}


def brute_force_dedup(records, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in records]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id)
        and 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = connected_components(dict(shingle_sets), edges)
    return sort_records(
        (doc_id, len(doc_shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@given(st.text("aAbÄä \t\n\x0b\x1c\xa0") | st.text(), st.integers(1, 5))
def test_shingles_and_hash_count_match_reference(text, size):
    actual = {b" ".join(words).decode() for words in shingle_set(text.encode(), size)}
    assert actual == shingles(text, size)
    assert len(shingle_hashes(text.encode(), size)) == len(actual)


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 8), st.integers(3, 7), st.integers(0, 2), st.randoms())
def test_signatures_within_max_distance_share_bucket_key(chunks, width, errors, rng):
    index = HammingIndex(chunks, width, errors)
    left = np.frombuffer(rng.randbytes(index.symbols), np.uint8)[None]
    right = left.copy()
    right[0, rng.sample(range(index.symbols), index.max_distance)] ^= 1
    shared_keys = np.intersect1d(index.keys(left), index.keys(right))
    assert index.are_close(left, right).all()
    assert index.first_meet_in(shared_keys, left, right).sum() == 1


def test_signature_distance_is_binomial_at_threshold():
    index = HammingIndex.for_similarity(0.8)
    rng = np.random.default_rng(0)
    unions = rng.integers(1 << 64, size=(3000, 100), dtype=np.uint64)
    left, right = (
        compute_signatures(list(s), index.symbols)
        for s in (unions[:, :90], unions[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.1)
    assert index.are_close(left, right).mean() >= 0.999


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_prose(1, 60_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *((30, "a b c d e"), (31, "A b c d e f"), (32, "k l m n"), (33, "k l m n o")),
        *(
            (40, long_text),
            (41, apply_random_edits(long_text, 900, 0)),
            (42, long_text[: len(long_text) // 2]),
        ),
        *((50, "one"), (50, "one"), (51, "ONE\n"), (None, "one"), (52, "Ä"), (53, "ä")),
    ]
    docs = add_conflicting_columns(
        documents(spark, records), "low", "key", "signature", "kept"
    )
    actual = rows(find_near_duplicates(docs, 2))
    assert actual == brute_force_dedup(records, 2)
    assert {(31, 5, 30, False), (33, 4, 33, True)} <= set(actual)


def test_skewed_cluster_with_outliers_and_chain_matches_brute_force(
    spark, large_data_plans
):
    base = random_prose(2, 300)
    chain = [random_prose(3, 300)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 5, step))
    outliers = [apply_random_edits(base, 11, 100 + seed) for seed in range(30)]
    texts = [
        apply_random_edits(base, 1 + seed % 7, 200 + seed) for seed in range(90)
    ] + [base] * 40
    texts += (
        chain
        + outliers
        + [apply_random_edits(text, 5, 300 + n) for n, text in enumerate(outliers)]
    )
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    assert rows(
        find_near_duplicates(documents(spark, records), block_rows=8)
    ) == brute_force_dedup(records, 5)


def test_tiled_comparison_finds_edges_missed_by_bucket_representatives(spark):
    single_bucket_index = HammingIndex(chunks=1, width=1, errors=1)
    originals = [random_prose(seed, 100) for seed in range(20)]
    records = list(
        enumerate(originals + [apply_random_edits(text, 1, 0) for text in originals])
    )
    result = find_near_duplicates(
        documents(spark, records), index=single_bucket_index, block_rows=4
    )
    assert rows(result) == brute_force_dedup(records, 5)


def test_drop_near_duplicates_preserves_all_columns(spark):
    text = random_prose(4, 200)
    docs = add_conflicting_columns(
        documents(spark, [apply_random_edits(text, 1, 0), text, None, "other"]), "kept"
    )
    assert rows(drop_near_duplicates(docs)) == rows(docs.where("doc_id != 1"))


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, medium_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(medium_dir, "documents")
    ]
    assert rows(queries.near_copies(spark, medium_dir)) == brute_force_dedup(records, 2)
