import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellworks.operators import centrality
from cellworks.operators.centrality import rank_nodes
from cellworks.operators.links import connected_components
from cellworks.operators.tree import resolve_paths, compute_folder_totals
from cellworks.queries.campus import SCHEMAS
from cellworks.queries.search import word_graph_rank
from tests import brute_force
from tests.support import frame, rows, stages_run, read_table_rows


def exact_pagerank(edges):
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights += weights.T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15)
    )
    degrees = (weights > 0).sum(0)
    return [
        (node, degree, pytest.approx(score, rel=1e-7))
        for node, degree, score in zip(nodes, degrees, scores)
    ]


def test_connected_components_of_long_chain_and_star(spark, either_plan):
    chain = random.Random(1).sample([f"c{i:04}" for i in range(2000)], k=2000)
    spokes = [f"h{i:03}" for i in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *(("h150", spoke) for spoke in spokes),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        frame(spark, edges, "a STRING, b STRING")
    ).frame
    assert rows(components_df) == [(n, "c0000") for n in sorted(chain)[1:]] + [
        (n, "h000") for n in spokes[1:]
    ]


def test_tree_traversal_handles_deep_nesting_and_cycles(spark, either_plan):
    depth = 37
    entries = [(n, n - 1 if n else None, f"d{n}", True, 99) for n in range(depth)] + [
        (100, depth - 1, "deep", False, 2**40),
        (101, 0, "open", False, None),
        (102, None, "top", False, 1),
        (103, 102, "below a file", False, 1),
        (104, 999, "orphan", True, 1),
        (105, 106, "ring", True, 1),
        (106, 105, "ring", True, 1),
        (107, 105, "below a ring", False, 2**62),
    ]
    entries_df = frame(spark, entries, SCHEMAS["fs_entries"])
    assert rows(resolve_paths(entries_df)) == [
        (100, "".join(f"/d{n}" for n in range(depth)) + "/deep", depth + 1, 2**40),
        (101, "/d0/open", 2, None),
        (102, "/top", 1, 1),
    ]
    assert rows(compute_folder_totals(entries_df)) == [
        (n, 1 if n else 2, depth - 1 - n, 2**40) for n in range(depth)
    ]


def test_pagerank_of_star_and_disconnected_pair_without_broadcast(
    spark, large_data_plans
):
    edges = [("hub", f"n{i}", i + 1) for i in range(30)] + [
        ("x", "y", 5),
        ("n0", "n1", 9),
    ]
    ranks_df = rank_nodes(
        frame(spark, edges, "one STRING, other STRING, weight BIGINT")
    )
    assert rows(ranks_df) == exact_pagerank(edges)


def test_word_graph_rank_matches_exact_pagerank(spark, odd_dir):
    lexicon = brute_force.split_lexicon(read_table_rows(odd_dir, "lexicon"))
    edges = []
    for row in read_table_rows(odd_dir, "text_lines"):
        words = [
            (offset, word)
            for offset, word in brute_force.tokens(row["line"], *lexicon)
            if len(word) > 1
        ]
        edges += [
            (first, second, 1)
            for first_offset, first in words
            for second_offset, second in words
            if first != second
            and second_offset >= first_offset + len(first)
            and not row["line"][first_offset + len(first) : second_offset].strip(
                " \N{IDEOGRAPHIC SPACE}"
            )
        ]
    assert rows(word_graph_rank(spark, odd_dir)) == exact_pagerank(edges)


def test_large_graph_state_is_not_collected_to_driver(spark):
    endpoint_cols = (
        F.concat(F.lit(name), "id").alias(name) for name in ("one", "other")
    )
    with stages_run(spark) as stages:
        ranks_df = rank_nodes(
            spark.range(40_000).select(
                *endpoint_cols, (F.col("id") + 1).alias("weight")
            )
        )
        assert (
            ranks_df.where("abs(score - 1) < 1e-7 AND neighbours = 1").count() == 80_000
        )
    assert (
        max(stage.resultSize() - 30_000 * stage.numTasks() for stage in stages)
        < 100_000
    )


def test_pagerank_handles_node_id_hash_collisions(spark, monkeypatch):
    original_node_id = centrality._node_id
    monkeypatch.setattr(
        centrality,
        "_node_id",
        lambda node, seed: original_node_id(node, seed) if seed else F.length(node),
    )
    edges = [("a", "b", 1), ("b", "c", 3)]
    ranks_df = rank_nodes(
        frame(spark, edges, "one STRING, other STRING, weight BIGINT")
    )
    assert rows(ranks_df) == exact_pagerank(edges)
