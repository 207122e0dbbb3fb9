"""Path resolution and recursive totals from the per-folder listings of a file system.

An entry has a unique ``entry_id``, the ``parent_id`` of its folder (null under the root), an
``entry_name``, ``is_directory`` and ``size_bytes``. Listings are not atomic, so an entry's ancestry
may include a missing parent, a file or a cycle. Such entries are unreachable and are excluded.

The traversal iterates over folders only and uses pointer jumping to double the distance covered in
each iteration, so a tree of depth d takes about log2(d) iterations. Files are joined or summed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized

_TOTALS = ("file_count", "folder_count", "total_bytes")


def resolve_paths(entries: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``depth`` of every reachable file."""
    path_segment = F.concat(F.lit("/"), "entry_name")

    def prepend_ancestor_path(_: SizedFrame, joined: DataFrame) -> DataFrame:
        return joined.withColumns(
            {
                "path": F.concat_ws("", "above.path", "path"),
                "depth": F.coalesce("above.depth", F.lit(0)) + F.col("depth"),
            }
        )

    folders = entries.where("is_directory").select(
        "entry_id",
        F.col("parent_id").alias("ancestor"),
        path_segment.alias("path"),
        F.lit(1).cast("long").alias("depth"),
    )
    parents = _traverse_ancestors(folders, prepend_ancestor_path).select(
        F.col("entry_id").alias("parent_id"), "path", "depth"
    )
    return (
        lookup_join(
            entries.where(~F.col("is_directory")), parents, ["parent_id"], "left"
        )
        .where(F.col("parent_id").isNull() | F.col("path").isNotNull())
        .select(
            "entry_id",
            F.concat_ws("", "path", path_segment).alias("file_path"),
            (F.coalesce("depth", F.lit(0)) + 1).alias("depth"),
            "size_bytes",
        )
    )


def compute_folder_totals(entries: DataFrame) -> DataFrame:
    """Return the recursive file count, folder count and total bytes of every reachable folder."""

    def add_totals(folders: DataFrame, increments: DataFrame) -> DataFrame:
        increment_structs = increments.select(
            "entry_id", F.struct(*_TOTALS).alias("more")
        )
        sums = {
            name: F.col(name) + F.coalesce(f"more.{name}", F.lit(0)) for name in _TOTALS
        }
        return (
            folders.join(increment_structs, "entry_id", "left")
            .withColumns(sums)
            .drop("more")
        )

    def propagate_totals(previous_state: SizedFrame, joined: DataFrame) -> DataFrame:
        sums = previous_state.frame.groupBy("ancestor").agg(*map(F.sum, _TOTALS))
        return add_totals(joined, sums.toDF("entry_id", *_TOTALS))

    # Totals keep accumulating in a cycle until it is dropped; use a decimal to avoid overflow.
    file_bytes = F.when(
        ~F.col("is_directory"), F.col("size_bytes").cast("decimal(38, 0)")
    )
    direct_totals = entries.groupBy("parent_id").agg(
        F.count_if(~F.col("is_directory")),
        F.count_if("is_directory"),
        F.sum(file_bytes),
    )
    folders = entries.where("is_directory").select(
        "entry_id",
        F.col("parent_id").alias("ancestor"),
        *(F.lit(0).alias(n) for n in _TOTALS),
    )
    totals = _traverse_ancestors(
        add_totals(folders, direct_totals.toDF("entry_id", *_TOTALS)), propagate_totals
    ).frame
    return totals.select("entry_id", *(F.col(name).cast("long") for name in _TOTALS))


def _traverse_ancestors(
    folders: DataFrame, update_fn: Callable[[SizedFrame, DataFrame], DataFrame]
) -> SizedFrame:
    """Advance each folder's ``ancestor`` by pointer jumping until it reaches the root (null).

    ``update_fn`` receives the folders before and after each jump, the latter with the ancestor's
    row in ``above``. If no new folder reaches the root in an iteration, the rest are unreachable.
    """
    reached_root = F.col("ancestor").isNull()
    state = checkpoint_sized(folders, arrived=F.count_if(reached_root))
    prev_resolved_count = 0
    while prev_resolved_count < state.figures["arrived"] < state.rows:
        prev_resolved_count = state.figures["arrived"]
        ancestors = state.select(
            F.col("entry_id").alias("ancestor"), F.struct("*").alias("above")
        )
        joined = (
            lookup_join(state.frame, ancestors, ["ancestor"], "left")
            .where(reached_root | F.col("above").isNotNull())
            .withColumn("ancestor", F.col("above.ancestor"))
        )
        updated = update_fn(state, joined).select(*folders.columns)
        state = checkpoint_sized(updated, arrived=F.count_if(reached_root))
    return state.where(reached_root)
