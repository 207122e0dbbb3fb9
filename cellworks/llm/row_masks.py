"""Bitmask prefiltering to drop unneeded texts before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.plans.sizing import SizedFrame
from cellworks.plans.workspace import Workspace

_ROWS_PER_MASK = 64


def prefilter_by_keys(
    df: DataFrame, keys: SizedFrame, workspace: Workspace, *key_cols: str
) -> DataFrame:
    """Drop rows with no match in ``keys`` using a broadcast semi join on bitmasks.

    The last of ``key_cols`` must be an integer column. The filter applies only when ``keys`` is
    too large to broadcast but fits once packed into bitmasks over consecutive integers. Otherwise
    no rows are dropped, so the caller must follow up with an exact join.
    """
    if keys.fits_broadcast:
        return df
    *prefix_cols, int_col = key_cols
    bit_index = F.pmod(int_col, F.lit(_ROWS_PER_MASK))
    bucket = F.xxhash64(*prefix_cols, F.col(int_col) - bit_index)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    masks = workspace.save(
        keys.frame.groupBy(bucket.alias("run")).agg(F.bit_or(bit).alias("mask"))
    )
    is_bit_set = (bucket == F.col("run")) & (F.col("mask").bitwiseAND(bit) != 0)
    return (
        df.join(masks.join_side(), is_bit_set, "left_semi")
        if masks.fits_broadcast
        else df
    )
