"""Array functions that are not built into Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a Hillis-Steele scan: the stride doubles at each step, so n elements take n log n
    additions. Appending one sum at a time would copy the array n times.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.when(
            F.size(values) > 1, F.aggregate(steps, values, scan_step)
        ).otherwise(values)

    # Bind the array to a lambda variable so it is evaluated once rather than at every reference.
    return F.transform(F.array(numbers), scan)[0]


def explode_symmetric_pairs(left_col: str, right_col: str) -> Column:
    """Explode a pair of columns into two rows: ``(left, right)`` and ``(right, left)``."""
    return F.inline(
        F.arrays_zip(F.array(left_col, right_col), F.array(right_col, left_col))
    )
