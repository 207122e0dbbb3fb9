"""Inverted index, search and keyword extraction over lines ``(file_id, byte_offset, line)``.

A line that was delivered more than once counts once. Queries are rows ``(search_id, phrase)``
and are tokenized the same way as the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.operators.counts import word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import LINE_IN_BLOCK, LINE_KEY, distinct_lines
from cellworks.operators.tokens import tokenize
from cellworks.plans.joins import is_common_key, long_tail_join, lookup_join
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.sizing import checkpoint_sized, text_sized_shuffles

# Scores are ranked at this precision so that floating-point summation order cannot affect ranks.
SCORE_DECIMALS = 6


def build_postings(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Build a posting per word and file, with term frequency, line count and first line offset."""
    return (
        word_count(distinct_lines(lines), "line", dictionary, by=LINE_IN_BLOCK)
        .groupBy("word", "file_id")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("line_count"),
            F.min("byte_offset").alias("first_offset"),
        )
    )


def find_lines_with_all_words(
    lines: DataFrame, queries: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """For each query, find the lines that contain all of its tokens.

    Tokens are filtered to the query terms as lines are read, so only those are shuffled. Each
    line is then checked only against queries whose longest word, usually their rarest, it
    contains, so common words cause no fan-out.
    """
    parsed_queries = checkpoint_sized(
        tokenize(queries, "phrase", dictionary, ["search_id"])
        .groupBy("search_id")
        .agg(
            F.collect_set("word").alias("required"),
            F.max(F.struct(F.length("word"), "word"))["word"].alias("word"),
        )
    )
    query_vocab = checkpoint_sized(
        parsed_queries.frame.select(F.explode("required").alias("word")).distinct()
    )
    tokens = tokenize(lines, "line", dictionary, LINE_KEY)
    candidates = (
        lookup_join(tokens, query_vocab, ["word"], "left_semi")
        .groupBy(*LINE_KEY)
        .agg(F.sort_array(F.collect_set("word")).alias("held"))
        .withColumn("word", F.explode("held"))
    )
    return (
        lookup_join(candidates, parsed_queries, ["word"])
        .where(F.size(F.array_except("required", "held")) == 0)
        .select("search_id", *LINE_KEY)
    )


def rank_files_by_bm25(
    lines: DataFrame,
    queries: DataFrame,
    dictionary: Dictionary,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``k`` files per query, ranked by Okapi BM25 with parameters k1 and b.

    Words outside the query vocabulary only add to a file's length, so they are counted under a
    single null word and only postings that can affect a score are shuffled.
    """
    terms = checkpoint_sized(
        tokenize(queries, "phrase", dictionary, ["search_id"]).distinct()
    )
    query_vocab = checkpoint_sized(
        terms.frame.select("word", F.col("word").alias("wanted")).distinct()
    )
    tokens = tokenize(distinct_lines(lines), "line", dictionary, ["file_id"])
    postings = checkpoint_sized(
        lookup_join(tokens, query_vocab, ["word"], "left")
        .groupBy("file_id", F.col("wanted").alias("word"))
        .agg(F.count("*").alias("tf"))
    ).frame
    file_lengths = checkpoint_sized(
        postings.groupBy("file_id").agg(F.sum("tf").alias("length")),
        mean=F.avg("length"),
    )
    idf = F.log1p((file_lengths.rows - F.count("*") + 0.5) / (F.count("*") + 0.5))
    hits = postings.where(F.col("word").isNotNull())
    word_idf = checkpoint_sized(hits.groupBy("word").agg(idf.alias("idf")))
    hits = lookup_join(lookup_join(hits, file_lengths, ["file_id"]), word_idf, ["word"])
    tf = F.col("tf")
    relative_length = F.col("length") / (file_lengths.figures["mean"] or 1)
    term_score = (
        F.col("idf") * (k1 + 1) * tf / (tf + k1 * (1 - b + b * relative_length))
    )
    scores = (
        lookup_join(
            hits.select("word", "file_id", term_score.alias("gain")), terms, ["word"]
        )
        .groupBy("search_id", "file_id")
        .agg(F.sum("gain").alias("score"))
    )
    order = [F.round("score", SCORE_DECIMALS).desc(), "file_id"]
    ranked = top_k_per_group(scores, ["search_id"], order, k, "hit_rank")
    return ranked.select("search_id", "hit_rank", "file_id", "score")


def extract_keywords(
    lines: DataFrame, dictionary: Dictionary, k: int = 5, min_length: int = 2
) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF ``score``."""
    counts = word_count(distinct_lines(lines), "line", dictionary, by=["file_id"])
    order = [F.round("score", SCORE_DECIMALS).desc(), "word"]
    with text_sized_shuffles(lines):
        postings = checkpoint_sized(counts.where(F.length("word") >= min_length))
        num_files = postings.frame.select(F.count_distinct("file_id")).scalar()
        idf = F.log(num_files / F.count("*")).alias("idf")
        word_idf = checkpoint_sized(
            postings.frame.groupBy("word").agg(idf, is_common_key(postings))
        )
        scores = long_tail_join(postings.frame, word_idf, ["word"]).select(
            "file_id", "word", (F.col("cnt") * F.col("idf")).alias("score")
        )
        ranked = checkpoint_sized(
            top_k_per_group(scores, ["file_id"], order, k, "word_rank")
        )
    return ranked.frame.select("file_id", "word_rank", "word", "score")
