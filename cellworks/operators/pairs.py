"""Bigram counts, collocations and word co-occurrence graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import TEXT_ID, TEXT_ID_AND_COPIES, deduplicate_texts
from cellworks.operators.tokens import tokenize_with_positions
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import checkpoint_sized, text_sized_shuffles

SPACES = " \N{IDEOGRAPHIC SPACE}"


def count_bigrams(
    df: DataFrame, text_col: str, dictionary: Dictionary, min_length: int = 2
) -> DataFrame:
    """Count how often (``cnt``) ``second_word`` directly follows ``first_word``, ignoring spaces.

    Rows with a null ``second_word`` hold the unigram count of ``first_word``, so one pass computes
    both. Positions skip spaces, so two tokens are adjacent exactly when one ends at the position
    (``junction``) where the other starts. Tokens with the same start or end differ in length.
    """
    lines = deduplicate_texts(df, text_col)
    tokens = tokenize_with_positions(
        lines, text_col, dictionary, TEXT_ID_AND_COPIES, ignoring=SPACES
    )
    boundaries = F.array("start_pos", F.col("start_pos") + F.length("word"))
    next_words = F.collect_list(F.when(F.col("is_end") == 0, F.col("word")))
    return (
        tokens.where(F.length("word") >= min_length)
        .select(
            *TEXT_ID_AND_COPIES,
            "word",
            F.posexplode(boundaries).alias("is_end", "junction"),
        )
        .withColumn(
            "followers", next_words.over(Window.partitionBy(*TEXT_ID, "junction"))
        )
        .where(F.col("is_end") == 1)
        .withColumn(
            "second_word",
            F.explode(F.array_append("followers", F.lit(None).cast("string"))),
        )
        .groupBy(F.col("word").alias("first_word"), "second_word")
        .agg(F.sum("copies").alias("cnt"))
    )


def find_collocations(bigrams: DataFrame, min_count: int) -> DataFrame:
    """Return the bigrams seen at least ``min_count`` times, with their ``lift`` over chance.

    No bigram is more frequent than its words, so the many rarer words only add to the token total.
    """
    is_unigram = F.col("second_word").isNull()
    is_frequent = F.col("cnt") >= min_count
    with text_sized_shuffles(bigrams):
        ngrams = checkpoint_sized(
            bigrams.where(is_unigram | is_frequent),
            tokens=F.sum(F.when(is_unigram, F.col("cnt"))),
        )
    unigrams = checkpoint_sized(
        ngrams.frame.where(is_unigram & is_frequent).select("first_word", "cnt")
    )
    pairs = ngrams.frame.where(~is_unigram)
    for side in ("first", "second"):
        counts = unigrams.select(
            F.col("first_word").alias(f"{side}_word"), F.col("cnt").alias(side)
        )
        pairs = lookup_join(pairs, counts, [f"{side}_word"])
    lift = (
        F.col("cnt")
        / F.col("first")
        * (ngrams.figures["tokens"] or 0)
        / F.col("second")
    )
    return pairs.select("first_word", "second_word", "cnt", lift.alias("lift"))


def build_cooccurrence_graph(bigrams: DataFrame) -> DataFrame:
    """Build undirected edges ``(one, other, weight)`` between distinct adjacent words."""
    word_cols = ("first_word", "second_word")
    return (
        bigrams.where(F.col("first_word") != F.col("second_word"))
        .groupBy(
            F.least(*word_cols).alias("one"), F.greatest(*word_cols).alias("other")
        )
        .agg(F.sum("cnt").alias("weight"))
    )
