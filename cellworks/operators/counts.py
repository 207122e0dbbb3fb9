"""Word counts and other sums by key. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.functions.columns import PAYLOAD_COLUMN
from cellworks.functions.text import LATIN, RegexMatches, TokenRules
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.rows import to_cells
from cellworks.operators.tokens import tokenize
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.sizing import checkpoint_sized


def sum_by_key(
    df: DataFrame, key_col: str, weight: Column | str | None = None
) -> DataFrame:
    """Sum the weights per key into a 64-bit ``total``. The default weight is 1.

    ``summed_rows`` counts rows with a non-null weight and ``unreadable_rows`` counts the rest.
    """
    weight = F.lit(1) if weight is None else weight
    return df.groupBy(key_col).agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("total"),
        F.count(weight).alias("summed_rows"),
        (F.count("*") - F.count(weight)).alias("unreadable_rows"),
    )


def word_count(
    df: DataFrame,
    text_col: str,
    dictionary: Dictionary | None = None,
    by: Sequence[str] = (),
    spelling: TokenRules = LATIN,
) -> DataFrame:
    """Count the occurrences (``cnt``) of each token (``word``), grouped by the ``by`` columns."""
    tokens = tokenize(df, text_col, dictionary, by, spelling)
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def alphabetic_word_count(
    df: DataFrame, text_col: str, spelling: TokenRules = LATIN
) -> DataFrame:
    """Like ``word_count`` for space-delimited text, treating CJK characters as separators.

    Space-delimited chunks are counted first, so normalization and the token patterns run once
    per distinct chunk instead of once per occurrence.
    """
    chunks = df.select(F.explode(F.split(text_col, " ")).alias("stretch"))
    tokens = F.concat(
        *(
            RegexMatches(F.col("folded"), pattern).words()
            for pattern in spelling.patterns
        )
    )
    return (
        chunks.groupBy("stretch")
        .count()
        .select(spelling.fold("stretch").alias("folded"), "count")
        .select(F.explode(tokens).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("cnt"))
    )


def word_count_with_row_count(
    df: DataFrame, text_col: str, dictionary: Dictionary, key_col: str
) -> DataFrame:
    """Like ``word_count``, adding ``row_count``: the number of distinct keys with the word."""
    return (
        word_count(df, text_col, dictionary, by=[key_col])
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("row_count"))
    )


def top_words(counts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their ``share`` of its tokens."""
    counts = checkpoint_sized(counts).frame
    totals = counts.groupBy(F.col(group_col).alias("total_of")).agg(
        F.sum("cnt").alias("total")
    )
    return (
        top_k_per_group(counts, [group_col], [F.desc("cnt"), "word"], k, "word_rank")
        .join(totals, F.col(group_col).eqNullSafe(F.col("total_of")))
        .select(
            group_col,
            "word_rank",
            "word",
            "cnt",
            (F.col("cnt") / F.col("total")).alias("share"),
        )
    )


def diff_word_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return words whose ``cnt_before`` and ``cnt_after`` differ; a missing word counts as 0."""
    combined = before.select(
        "word", F.col("cnt").alias("old"), F.lit(0).alias("new")
    ).unionByName(
        after.select("word", F.lit(0).alias("old"), F.col("cnt").alias("new"))
    )
    return (
        combined.groupBy("word")
        .agg(F.sum("old").alias("cnt_before"), F.sum("new").alias("cnt_after"))
        .where(F.col("cnt_before") != F.col("cnt_after"))
    )


def counts_to_cells(counts: DataFrame, ts: int) -> DataFrame:
    """Convert counts to cells keyed by word, with the count as a decimal string in ``f:c``."""
    return to_cells(counts, "word", {"cnt": PAYLOAD_COLUMN}, ts)
