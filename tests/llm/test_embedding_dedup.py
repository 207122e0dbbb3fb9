import math

import numpy as np

from cellworks.llm import queries
from cellworks.llm.embedding_dedup import PivotIndex, find_embedding_duplicates
from tests.llm.support import connected_components, add_conflicting_columns
from tests.support import frame, rows, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def brute_force_dedup(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = connected_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def make_clustered_vectors(sizes, noise, seed=0):
    """Generate random vector clusters with cosine similarities above and below the threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    matrix = rng.normal(size=(len(sizes), 64))[cluster_ids] + noise * rng.normal(
        size=(len(cluster_ids), 64)
    )
    return matrix * rng.uniform(0.1, 10, (len(cluster_ids), 1)), cluster_ids % 3


def make_embeddings_df(spark, matrix, labels):
    return frame(
        spark,
        zip(range(len(matrix)), matrix.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )


def test_handles_edge_case_rows(spark, either_plan):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    records = [
        *(
            (1, unit_vector(0), 0),
            (2, unit_vector(10), 0),
            (3, unit_vector(20), 0),
            (4, unit_vector(32), 0),
            (5, unit_vector(0), 1),
        ),
        *((6, [1e-200, 0.0], 1), (6, [1e-200, 0.0], 1), (7, [1e200, 0.0], 1)),
        *(
            (8, [1.0, 0.0, 0.0], 0),
            (9, [2.0, 0.0, 0.1], 0),
            (10, unit_vector(0), None),
            (11, unit_vector(0), None),
        ),
        (None, unit_vector(0), 0),
        *((20 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
    ]
    vectors = add_conflicting_columns(
        frame(spark, records, EMBEDDINGS_SCHEMA), "node", "pivot", "n_links"
    )
    assert rows(find_embedding_duplicates(vectors)) == [
        (None, 0, None, True),
        *((1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (4, 0, 4, True)),
        *((5, 3, 5, True), (6, 3, 5, False), (6, 3, 5, False), (7, 3, 5, False)),
        *((8, 1, 8, True), (9, 1, 8, False), (10, 0, 10, True), (11, 0, 11, True)),
        *((vec_id, 0, vec_id, True) for vec_id in range(20, 32)),
    ]


def test_recall_for_pairs_near_threshold(spark):
    matrix, labels = make_clustered_vectors([2] * 2000, noise=0.135)
    actual = rows(find_embedding_duplicates(make_embeddings_df(spark, matrix, labels)))
    expected = brute_force_dedup(matrix, labels)
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 2000
    )


def test_tiled_skewed_cluster_counts_each_edge_once(spark, large_data_plans):
    matrix, labels = make_clustered_vectors([150, 20] + [1] * 280, noise=0.13)
    matrix[-40:], labels[-40:] = matrix[0], labels[0]
    result = find_embedding_duplicates(
        make_embeddings_df(spark, matrix, labels), index=PivotIndex(block_rows=16)
    )
    assert rows(result) == brute_force_dedup(matrix, labels)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_duplicates(frame(spark, [], EMBEDDINGS_SCHEMA))) == []


def test_query_matches_brute_force(spark, medium_dir):
    records = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix, labels = (
        np.array([row[name] for row in records]) for name in ("embedding", "label")
    )
    assert rows(queries.similar_embeddings(spark, medium_dir)) == brute_force_dedup(
        matrix, labels
    )
