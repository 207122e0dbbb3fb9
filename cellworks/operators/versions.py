"""Selection, deduplication and pruning of column versions.

Versions are ordered by ``ts``. Cells with the same column and ``ts`` are duplicates of one version.
Ties are broken by the optional ``precedence_cols`` and then by value, keeping the greatest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.functions.columns import CELL_FIELDS, COLUMN_KEY
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.skew import transform_by_skew, find_hot_keys

DEFAULT_MAX_VERSIONS = 3


def latest_cells(cells: DataFrame, precedence_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of every column.

    Partial aggregation reduces a hot column to one row per task before the shuffle.
    """
    latest = F.max(F.struct("ts", *precedence_cols, "value")).alias("newest")
    return cells.groupBy(*COLUMN_KEY).agg(latest).select(*COLUMN_KEY, "newest.*")


def deduplicate_versions(
    cells: DataFrame, precedence_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one cell per column and timestamp."""
    preferred_cell = F.max(F.struct(*precedence_cols, "value")).alias("winner")
    return (
        cells.groupBy(*COLUMN_KEY, "ts")
        .agg(preferred_cell)
        .select(*COLUMN_KEY, "ts", "winner.*")
    )


def latest_versions(
    cells: DataFrame, max_versions: int, precedence_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``max_versions`` versions of every column."""
    if max_versions == 1:
        return latest_cells(cells, precedence_cols)
    pruned = prune_hot_versions(cells, max_versions, precedence_cols)
    return rank_versions(pruned, max_versions, precedence_cols).drop("age")


def prune_hot_versions(
    cells: DataFrame, max_versions: int, precedence_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop enough outdated cells for every column to fit in one task.

    Only hot columns are pruned, in two steps that both reduce the data before shuffling: an
    aggregation deduplicates each version, and a rank limit drops the old versions.
    """

    def keep_latest_versions(hot_cells: DataFrame) -> DataFrame:
        versions = deduplicate_versions(hot_cells, precedence_cols)
        return top_k_per_group(
            versions, COLUMN_KEY, [F.desc("ts")], max_versions, "age"
        ).drop("age")

    return transform_by_skew(
        cells.select(*CELL_FIELDS, *precedence_cols),
        COLUMN_KEY,
        hot=keep_latest_versions,
    )


def prune_versions_for_sort(
    cells: DataFrame, max_versions: int, precedence_cols: Sequence[str]
) -> DataFrame:
    """Like ``prune_hot_versions``, but for a sort, which rereads its input to pick range bounds.

    If there are hot columns, they are salted and all cells go through one shuffle. The sort then
    reuses that shuffle's output, so the source is scanned once, apart from key sampling.
    """
    hot_keys = find_hot_keys(cells, COLUMN_KEY)
    if not hot_keys:
        return cells
    salted = hot_keys.scatter(cells)
    return rank_versions(
        salted, max_versions, precedence_cols, (*COLUMN_KEY, "salt")
    ).drop("salt")


def rank_versions(
    cells: DataFrame,
    max_versions: int,
    precedence_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = COLUMN_KEY,
) -> DataFrame:
    """Like ``latest_versions``, but add each version's rank as ``age``, where 1 is the latest.

    A column's cells are processed in one task, so run ``prune_hot_versions`` first on skewed input.
    """
    if max_versions < 1:
        raise ValueError(f"At least one version must be kept, not {max_versions}")
    order_cols = [F.desc(name) for name in ("ts", *precedence_cols, "value")]
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    if max_versions > 1:
        is_duplicate = F.lag("ts").over(window).eqNullSafe(F.col("ts"))
        cells = cells.withColumn("loses_tie", is_duplicate).where(~F.col("loses_tie"))
    ranked = cells.withColumn("age", F.row_number().over(window))
    return ranked.where(F.col("age") <= max_versions).drop("loses_tie")


def merge_cells(
    target: DataFrame, updates: DataFrame, max_versions: int = DEFAULT_MAX_VERSIONS
) -> DataFrame:
    """Upsert ``updates`` into ``target``. An update only overwrites a cell with the same ``ts``."""
    combined = target.select(*CELL_FIELDS, F.lit(False).alias("is_update")).unionByName(
        updates.select(*CELL_FIELDS, F.lit(True).alias("is_update"))
    )
    return latest_versions(combined, max_versions, ["is_update"]).select(*CELL_FIELDS)


def filter_time_range(
    cells: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return the cells with ``start <= ts < end``. Pass None to leave either side unbounded."""
    if start is not None:
        cells = cells.where(F.col("ts") >= start)
    if end is not None:
        cells = cells.where(F.col("ts") < end)
    return cells
