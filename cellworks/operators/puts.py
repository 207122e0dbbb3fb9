"""Validation of keyed writes (puts) and their conversion to cells.

A put contains the ``cells`` to write under one ``row_key``. ``put_id`` is its position in the
write log, and a cell's ``ts`` defaults to the put's ``arrived_at``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.functions.columns import CELL_FIELDS

PUT_SCHEMA = (
    "put_id BIGINT, arrived_at TIMESTAMP, row_key STRING, "
    "cells ARRAY<STRUCT<family: STRING, qualifier: STRING, ts: BIGINT, value: STRING>>"
)


def cell_count() -> Column:
    """Return the number of cells in a put, or 0 for a null array."""
    return F.coalesce(F.array_size("cells"), F.lit(0)).cast("long")


def rejection_reason(families: Collection[str]) -> Column:
    """Return a put's first validation error for a table with these families, or null if valid."""

    def has_unknown_family(cell: Column) -> Column:
        return cell["family"].isNull() | ~cell["family"].isin(*families)

    def is_incomplete(cell: Column) -> Column:
        return cell["qualifier"].isNull() | cell["value"].isNull()

    return (
        F.when(F.col("row_key").isNull() | (F.length("row_key") == 0), "no_row_key")
        .when(cell_count() == 0, "no_cells")
        .when(F.exists("cells", has_unknown_family), "unknown_family")
        .when(F.exists("cells", is_incomplete), "incomplete_cell")
    )


def refused_puts(puts: DataFrame, families: Collection[str]) -> DataFrame:
    """Return invalid puts, deduplicated by ``put_id``, adding ``reason`` and ``cell_count``."""
    return (
        puts.withColumns(
            {"reason": rejection_reason(families), "cell_count": cell_count()}
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["put_id"])
    )


def valid_puts_to_cells(puts: DataFrame, families: Collection[str]) -> DataFrame:
    """Explode valid puts into timestamped cells, each with its ``put_id``."""
    return (
        puts.where(rejection_reason(families).isNull())
        .select("put_id", "arrived_at", "row_key", F.inline("cells"))
        .withColumn("ts", F.coalesce("ts", F.unix_millis("arrived_at")))
        .select(*CELL_FIELDS, "put_id")
    )
