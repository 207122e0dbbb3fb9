"""Partitioning of the pairwise comparisons in an arbitrarily large bucket into bounded-size tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = ("low_block", "high_block")


def block_count(row_count: Column, rows_per_block: int) -> Column:
    return F.ceil(row_count / rows_per_block).cast("int")


def replicate_to_tiles(
    df: DataFrame, block_id: Column, num_partner_blocks: Column
) -> DataFrame:
    """Assign each row a ``block`` and replicate it to one tile per block below ``num_partner_blocks``.

    A diagonal tile compares the rows within one block. An off-diagonal tile compares rows only
    across its two blocks, so each pair of rows is compared in at most one tile.
    """
    partner_block = F.explode(F.sequence(F.lit(0), num_partner_blocks - 1))
    blocked_df = df.withColumn("block", block_id.cast("int"))
    return assign_partner_tile(blocked_df.withColumn("partner", partner_block))


def assign_partner_tile(df: DataFrame) -> DataFrame:
    """Replace ``partner`` with the tile coordinates of the row's ``(block, partner)`` pair."""
    tile_coords = (F.least("block", "partner"), F.greatest("block", "partner"))
    return df.withColumns(dict(zip(TILE, tile_coords))).drop("partner")
