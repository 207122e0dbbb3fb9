"""Unsupervised discovery of out-of-vocabulary terms in unsegmented text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.text import extract_cjk_runs
from cellworks.operators.dictionary import CHAR_BYTES, explode_positions, text_at
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, checkpoint_sized


def discover_terms(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    max_length: int = 4,
    min_count: int = 5,
    min_cohesion: float = 50,
    min_variety: int = 3,
) -> DataFrame:
    """Find character n-grams that are likely to be words but are missing from ``lexicon``.

    Candidates are filtered by frequency (``cnt``), the minimum observed-to-expected frequency
    ratio over all splits (``cohesion``), and accessor variety, the smaller of the distinct left
    and right neighbour counts (``variety``).

    The first pass over the text counts n-grams. The second collects neighbours only for the few
    candidates that meet the frequency and cohesion thresholds.
    """
    ngrams = _extract_ngrams(df, text_col, max_length)
    counts = ngrams.groupBy("term").agg(F.count("*").alias("cnt"))
    is_unigram = F.length("term") == 1
    frequent_ngrams = checkpoint_sized(
        counts.where(is_unigram | (F.col("cnt") >= min_count)),
        characters=F.sum(F.when(is_unigram, F.col("cnt"))),
    )
    known_terms = lexicon.select("term").distinct()
    candidates = frequent_ngrams.frame.where(~is_unigram).join(
        known_terms, "term", "left_anti"
    )
    cohesive_terms = _with_cohesion(candidates, frequent_ngrams).where(
        F.col("cohesion") >= min_cohesion
    )
    return _with_neighbour_variety(checkpoint_sized(cohesive_terms), ngrams).where(
        F.col("variety") >= min_variety
    )


def to_lexicon(terms: DataFrame) -> DataFrame:
    """Convert discovered terms to lexicon rows, keeping their metrics for manual review."""
    return terms.withColumns({"kind": F.lit("word"), "origin": F.lit("user")})


def _extract_ngrams(df: DataFrame, text_col: str, max_length: int) -> DataFrame:
    """Return one row per n-gram occurrence in a CJK run, with its ``term`` and byte ``size``."""
    positions = explode_positions(
        df.select(F.explode(extract_cjk_runs(text_col)).alias("run")), F.col("run")
    )
    remaining_bytes = F.length("context") - F.col("cursor") - CHAR_BYTES + 1
    max_bytes = F.least(remaining_bytes, F.lit(max_length * CHAR_BYTES))
    size = F.explode(F.sequence(F.lit(CHAR_BYTES), max_bytes, F.lit(CHAR_BYTES)))
    return positions.withColumn("size", size).withColumn(
        "term", text_at(size=F.col("size"))
    )


def _with_cohesion(terms: DataFrame, frequent_ngrams: SizedFrame) -> DataFrame:
    """Add ``cohesion``, the minimum observed-to-expected frequency ratio over a term's splits.

    Substrings of a frequent n-gram are also frequent, so their counts are in ``frequent_ngrams``.
    """
    parts = {"head": F.left("term", "cut"), "tail": F.substr("term", F.col("cut") + 1)}
    split_pos = F.explode(F.sequence(F.lit(1), F.length("term") - 1))
    splits = terms.withColumn("cut", split_pos).withColumns(parts)
    for part in parts:
        counts = frequent_ngrams.select(
            F.col("term").alias(part), F.col("cnt").cast("double").alias(f"{part}_cnt")
        )
        splits = lookup_join(splits, counts, [part])
    total_chars = float(frequent_ngrams.figures["characters"] or 0)
    ratio = F.col("cnt") * total_chars / (F.col("head_cnt") * F.col("tail_cnt"))
    return splits.groupBy("term", "cnt").agg(F.min(ratio).alias("cohesion"))


def _with_neighbour_variety(terms: SizedFrame, ngrams: DataFrame) -> DataFrame:
    """Add ``variety``, the smaller of a term's distinct left and right neighbour counts.

    A run boundary counts as one additional neighbouring character.
    """
    neighbours = F.array(text_at(-CHAR_BYTES), text_at(F.col("size"))).alias(
        "neighbours"
    )
    occurrences = ngrams.where(F.col("size") > CHAR_BYTES).select("term", neighbours)
    neighbour_counts = (F.count_if(F.col("side") == side) for side in (0, 1))
    return (
        lookup_join(occurrences, terms, ["term"], "left_semi")
        .select("term", F.posexplode("neighbours").alias("side", "neighbour"))
        .distinct()
        .groupBy("term")
        .agg(F.least(*neighbour_counts).alias("variety"))
        .join(terms.join_side(), "term")
        .select(*terms.frame.columns, "variety")
    )
