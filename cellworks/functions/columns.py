"""Cell schemas and ``family:qualifier`` column names.

A wide-column table is a DataFrame with one row per cell version. No field is null: a missing
cell has no row, and an empty value is a valid cell. Keys and values are strings or binary and are
compared bytewise. ``ts`` is the version timestamp, in epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

COLUMN_KEY = ("row_key", "family", "qualifier")
CELL_FIELDS = (*COLUMN_KEY, "ts", "value")

TEXT_CELL_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
)
BINARY_CELL_SCHEMA = (
    "row_key BINARY, family STRING, qualifier STRING, ts BIGINT, value BINARY"
)


class MalformedColumnError(ValueError):
    """Raised when a column name or column list cannot be parsed."""


@dataclass(frozen=True)
class ColumnName:
    """A column in a wide-column table. Construct it directly for names that ``parse`` rejects."""

    family: str
    qualifier: str

    @classmethod
    def parse(cls, name: str | ColumnName) -> ColumnName:
        """Parse ``family:qualifier``, requiring exactly one colon and two non-empty parts."""
        if isinstance(name, ColumnName):
            return name
        parts = name.split(":")
        if len(parts) != 2 or not all(parts):
            raise MalformedColumnError(
                f"Expected a column as family:qualifier, got {name!r}"
            )
        return cls(*parts)

    def matches(self) -> Column:
        """Return a predicate that matches cells in this column."""
        return (F.col("family") == self.family) & (F.col("qualifier") == self.qualifier)

    def __str__(self) -> str:
        return f"{self.family}:{self.qualifier}"


Columns = str | Iterable[str | ColumnName]

# The only column in count tables and index tables.
PAYLOAD_COLUMN = ColumnName("f", "c")


def parse_columns(columns: Columns) -> tuple[ColumnName, ...]:
    """Parse a non-empty column list from an iterable or a comma-separated string."""
    items = columns.split(",") if isinstance(columns, str) else columns
    parsed = tuple(ColumnName.parse(item) for item in items)
    if not parsed:
        raise MalformedColumnError("Expected at least one column")
    return parsed


def matches_any_column(columns: Columns) -> Column:
    """Return a predicate that matches cells in any of the columns and supports Parquet pushdown."""
    return reduce(or_, (column.matches() for column in parse_columns(columns)))
