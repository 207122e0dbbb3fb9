"""Connected components of rows that are linked through shared values."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized

_MAX_BATCHES_IN_MEMORY = 200
_LINK_KEY = ("family", "qualifier", "value")


def group_linked_rows(row_keys: DataFrame, linking_cells: DataFrame) -> DataFrame:
    """Label each distinct ``row_key`` with its group's minimum key (``group_key``) and size.

    Two rows are linked if they have the same value in the same column of ``linking_cells``. Each
    row is linked only to the minimum row key with that value, so a frequent value does not produce
    a quadratic number of edges.
    """
    row_values = checkpoint_sized(linking_cells.select("row_key", *_LINK_KEY)).frame
    min_row_keys = checkpoint_sized(
        row_values.groupBy(*_LINK_KEY)
        .agg(F.min("row_key").alias("low"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    links = lookup_join(row_values, min_row_keys, _LINK_KEY).select("row_key", "low")
    members = connected_components(links).select(
        F.col("high").alias("row_key"), F.col("low").alias("group_key")
    )
    sizes = checkpoint_sized(
        members.frame.groupBy("group_key").agg(F.count("*").alias("others"))
    )
    grouped = lookup_join(
        row_keys.select("row_key").distinct(), members, ["row_key"], "left"
    )
    grouped = grouped.withColumn("group_key", F.coalesce("group_key", "row_key"))
    return lookup_join(grouped, sizes, ["group_key"], "left").select(
        "row_key", "group_key", (F.coalesce("others", F.lit(0)) + 1).alias("group_size")
    )


def connected_components(links: DataFrame) -> SizedFrame:
    """Map every linked node (``high``) to the minimum node of its component (``low``).

    ``links`` has two node columns; a component's minimum node gets no row of its own. Large-star
    and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and
    Beyond"), which halves long paths in every iteration. Before each iteration, every task also
    contracts the paths within its own partition.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    ).where(F.col("high") != F.col("low"))
    node_type = edges.schema["high"].dataType.simpleString()
    while True:
        contracted = checkpoint_sized(
            edges.distinct().mapInArrow(
                _contract_partition, f"high {node_type}, low {node_type}"
            )
        )
        if _is_star_forest(contracted.frame):
            return contracted
        edges = _small_star(checkpoint_sized(_large_star(contracted.frame)).frame)


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node reachable from each node of an in-memory graph with 0-based ids."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _min_neighbours(edges: DataFrame, join_key: str) -> SizedFrame:
    return checkpoint_sized(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return node_stats.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _MAX_BATCHES_IN_MEMORY)):
        yield _contract_edges(chunk)


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges in ``batches`` with a star forest that has the same components."""
    endpoints = pa.chunked_array(
        [batch[side] for side in ("high", "low") for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    high, low = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = min_reachable_nodes(high, low, len(nodes))
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
    )
