"""PageRank on an undirected, weighted graph, as used by TextRank for keyword extraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.functions.arrays import explode_symmetric_pairs
from cellworks.plans.sizing import SizedFrame, checkpoint_sized, text_sized_shuffles
from cellworks.plans.skew import HotKeys

EDGES_PER_TASK = 2_000_000

# Kept small because broadcasts are collected on the driver, and each iteration needs two.
MAX_BROADCAST_STATE = 1 << 20


def rank_nodes(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return the PageRank ``score`` and degree (``neighbours``) per ``node``; scores average 1.

    ``edges`` lists each edge ``(one, other, weight)`` once. A node has a base score of
    ``1 - damping`` and distributes ``damping`` of its score to its neighbours by edge weight.

    On an undirected graph the linear system is symmetric, so conjugate gradients converge in a
    third of the iterations that power iteration needs. The Chronopoulos-Gear variant takes one
    pass over the edges per iteration, and both inner products are observed during the checkpoint
    write. Iteration stops once the residual bounds every score's relative error by ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping lies from 0 up to 1, not at {damping}")
    with text_sized_shuffles(edges):
        checkpointed_edges = checkpoint_sized(edges)
    nodes, arcs = _assign_node_ids(checkpointed_edges.frame)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, checkpointed_edges.rows // EDGES_PER_TASK)
    zero_cols = dict.fromkeys(("score", "direction", "effect"), F.lit(0.0))
    initial_state = checkpoint_sized(
        nodes.frame.select("id", "strength").withColumns(
            {**zero_cols, "residual": F.lit(1 - damping)}
        )
    )
    with _PartitionedGraph(arcs, n_partitions, initial_state, damping) as graph:
        state = graph.respond(initial_state.frame)
        residual_norm_sq, alpha = float("inf"), 1.0
        while state.rows and state.figures["worst"] > tolerance * (1 - damping):
            beta, residual_norm_sq = (
                state.figures["energy"] / residual_norm_sq,
                state.figures["energy"],
            )
            alpha = residual_norm_sq / (
                state.figures["curvature"] - beta * residual_norm_sq / alpha
            )
            state = graph.respond(_update_solver_state(state.frame, beta, alpha))
    return nodes.frame.join(state.frame.hint("merge"), "id").select(
        "node", "neighbours", "score"
    )


def _assign_node_ids(edges: DataFrame) -> tuple[SizedFrame, DataFrame]:
    """Return the nodes with a numeric ``id``, and two arcs ``(source, id, weight)`` per edge.

    Ids are hashes, which avoids a join with the edges. Seeds are tried until no ids collide.
    """
    nodes = checkpoint_sized(
        edges.select(F.explode(F.array("one", "other")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
    )
    for seed in count():
        nodes_with_ids = nodes.select("*", _node_id("node", seed).alias("id"))
        if nodes_with_ids.frame.select("id").distinct().count() == nodes.rows:
            break
    endpoints = ("source", "id")
    arcs = edges.select(
        explode_symmetric_pairs("one", "other").alias(*endpoints), "weight"
    ).dropna(subset=endpoints)
    return nodes_with_ids, arcs.withColumns(
        {endpoint: _node_id(endpoint, seed) for endpoint in endpoints}
    )


def _node_id(node: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _update_solver_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Take one conjugate gradient step; ``effect`` is the system matrix times ``direction``."""
    direction = F.col("residual") + beta * F.col("direction")
    direction_matvec = F.col("response") + beta * F.col("effect")
    return state.withColumns(
        {
            "direction": direction,
            "effect": direction_matvec,
            "score": F.col("score") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
    )


class _PartitionedGraph:
    """Graph arcs, partitioned and cached once to avoid shuffling them on every iteration.

    If the node state is small, it is broadcast and arcs are partitioned by target, so iterations
    need no shuffle; a node's degree is then bounded by the state's row count. Otherwise arcs are
    partitioned by source, hot keys are salted, and the state stays on the executors.
    """

    def __init__(
        self, arcs: DataFrame, n_partitions: int, state: SizedFrame, damping: float
    ):
        use_broadcast = state.fits_broadcast and state.size_bytes <= MAX_BROADCAST_STATE
        self._hubs = None if use_broadcast else HotKeys(arcs, ["source"])
        self._on = ["source", "salt"] if self._hubs else ["source"]
        if use_broadcast:
            self._strategy = "broadcast"
            self._arcs = arcs.repartition(n_partitions, "id")
        else:
            salted = self._hubs.scatter(arcs) if self._hubs else arcs
            partitioned = salted.repartition(n_partitions, *self._on)
            self._strategy, self._arcs = "merge", partitioned.sortWithinPartitions(
                *self._on
            )
        residual = F.col("residual")
        self._share = residual / F.col("strength")
        self._response = residual - damping * F.col("inflow")
        self._figures = {
            "energy": F.sum(self._share * residual),
            "curvature": F.sum(self._share * F.col("response")),
            "worst": F.max(F.abs(residual)),
        }

    def __enter__(self) -> _PartitionedGraph:
        # Spark only knows the partitioning of a cache once it is materialized.
        self._arcs.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._arcs.unpersist()

    def respond(self, state: DataFrame) -> SizedFrame:
        """Set ``response`` to each node's residual minus its neighbours' damped contributions."""
        contributions = state.select(
            F.col("id").alias("source"), self._share.alias("share")
        )
        if self._hubs:
            contributions = self._hubs.replicate(contributions)
        return checkpoint_sized(
            self._arcs.join(contributions.hint(self._strategy), self._on)
            .groupBy("id")
            .agg(F.sum(F.col("share") * F.col("weight")).alias("inflow"))
            .join(state.hint(self._strategy), "id")
            .withColumn("response", self._response)
            .drop("inflow"),
            **self._figures,
        )
