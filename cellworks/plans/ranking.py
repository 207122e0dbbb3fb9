"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Filtering on the uncast row number lets Spark apply the limit before the shuffle too, so a large
    group sends at most ``k`` rows per input partition to its task. Spark does so for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    if k < 1:
        raise ValueError(f"Cannot keep {k} rows per group")
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        df.withColumn(rank_col, row_number)
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )
