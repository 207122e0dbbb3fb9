"""Segmentation operators for CJK text that ignore the surrounding alphabetic tokens."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.text import NO_ALPHABET, CHINESE_NUMERALS, extract_cjk_runs
from cellworks.operators.dictionary import (
    CHAR_BYTES,
    Dictionary,
    has_digit_prefix,
    explode_positions,
    text_at,
)
from cellworks.operators.lines import TEXT_ID_AND_COPIES, deduplicate_texts
from cellworks.operators.tokens import pretokenize


def count_characters(df: DataFrame, text_col: str) -> DataFrame:
    """Count the occurrences of each Chinese, Japanese and Korean character."""
    characters = _explode_run_positions(df, text_col).select(text_at().alias("word"))
    return characters.groupBy("word").agg(F.count("*").alias("cnt"))


def segment(
    df: DataFrame, text_col: str, dictionary: Dictionary, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ``word`` per dictionary match, including overlaps, and per unmatched character.

    ``in_dictionary`` distinguishes the two cases. Numerals get no special treatment.
    """
    positions = dictionary.with_bridges(_explode_run_positions(df, text_col, keep_cols))
    in_dictionary = F.col("term").isNotNull()
    return (
        dictionary.with_terms(positions, how="left")
        .where(in_dictionary | ~F.col("bridged"))
        .select(
            *keep_cols,
            F.coalesce("term", text_at()).alias("word"),
            in_dictionary.alias("in_dictionary"),
        )
    )


def coverage(
    df: DataFrame, text_col: str, dictionary: Dictionary, group_col: str
) -> DataFrame:
    """Return each group's total and dictionary-covered CJK character counts, and their ratio."""
    totals = df.select(
        group_col, F.length(F.concat_ws("", extract_cjk_runs(text_col))), F.lit(0)
    )
    unmatched = segment(df, text_col, dictionary, [group_col]).where(
        ~F.col("in_dictionary")
    )
    return (
        totals.union(unmatched.select(group_col, F.lit(0), F.lit(1)))
        .toDF(group_col, "chars", "gaps")
        .groupBy(group_col)
        .agg(
            F.sum("chars").alias("run_chars"),
            (F.sum("chars") - F.sum("gaps")).alias("covered_chars"),
        )
        .withColumn("coverage", F.try_divide("covered_chars", "run_chars"))
    )


def extract_quantities(df: DataFrame, text_col: str, units: Dictionary) -> DataFrame:
    """Return one ``(kind, word)`` row per run of numerals and per unit that follows a number."""
    run = F.col("run")
    is_numeral = F.col("token").isNotNull()
    has_number = has_digit_prefix(run) | (F.translate(run, CHINESE_NUMERALS, "") != run)
    pretokens = pretokenize(df, text_col, (), NO_ALPHABET).where(
        is_numeral | has_number
    )
    return (
        units.with_terms(explode_positions(pretokens, run, ["token"]), how="left")
        .where(is_numeral | F.col("term").isNotNull())
        .select(
            F.when(is_numeral, "numeral").otherwise("unit").alias("kind"),
            F.coalesce("token", "term").alias("word"),
        )
    )


def build_lattice(df: DataFrame, text_col: str, dictionary: Dictionary) -> DataFrame:
    """Build the lattice of candidate words for non-overlapping segmentation.

    Every such segmentation splits at each character boundary that no term crosses, so the spans
    between those boundaries are independent. Spans repeat far more often than runs and are
    deduplicated, so the result grows with the vocabulary rather than with the corpus.

    Each row is a ``word`` (a term or a single character) at ``pos`` in the span ``TEXT_ID``, which
    occurs ``copies`` times. ``dictionary`` must contain only words.
    """
    runs = deduplicate_texts(
        df.select(F.explode(extract_cjk_runs(text_col)).alias("run")), "run"
    )
    positions = explode_positions(runs, F.col("run"), TEXT_ID_AND_COPIES).withColumn(
        "whole", F.when(F.col("pos") == 0, F.col("context"))
    )
    span_end = F.coalesce(
        F.get("cuts", F.col("number") + 1), F.length("whole") - CHAR_BYTES
    )
    span = F.substring("whole", F.col("cut") + 1, span_end - F.col("cut")).cast(
        "string"
    )
    occurrences = (
        dictionary.with_bridges(positions)
        .where(~F.col("bridged"))
        .groupBy(*TEXT_ID_AND_COPIES)
        .agg(
            F.sort_array(F.collect_list((F.col("pos") + 1) * CHAR_BYTES)).alias("cuts"),
            F.max("whole").alias("whole"),
        )
        .select("*", F.posexplode("cuts").alias("number", "cut"))
        .select(span.alias("stretch"), "copies")
    )
    spans = deduplicate_texts(occurrences, "stretch", F.col("copies"))
    positions = explode_positions(spans, F.col("stretch"), TEXT_ID_AND_COPIES)
    return dictionary.with_pieces(positions).select(*TEXT_ID_AND_COPIES, "pos", "word")


def sum_word_usage(
    lattice: DataFrame, weight_fn: Callable[..., pa.Array], *extra_cols: str
) -> DataFrame:
    """Sum segmentation weights per ``word`` into ``uses``, given the output of ``build_lattice``.

    ``weight_fn`` receives a batch of spans as lists of candidate lengths and ``extra_cols`` values,
    ordered by position and then length. It returns lists of candidate weights, from 0 to 1.
    """
    candidate = F.struct("pos", F.length("word").alias("length"), "word", *extra_cols)
    input_cols = (f"pieces.{name}" for name in ("length", *extra_cols))
    weights = F.arrow_udf(weight_fn, "array<double>")(*input_cols).alias("use")
    return (
        lattice.groupBy(*TEXT_ID_AND_COPIES)
        .agg(F.sort_array(F.collect_list(candidate)).alias("pieces"))
        .select(
            "copies",
            F.inline(F.arrays_zip(F.col("pieces.word").alias("word"), weights)),
        )
        .groupBy("word")
        .agg(F.sum(F.col("copies") * F.col("use")).alias("uses"))
    )


def count_longest_matches(
    df: DataFrame, text_col: str, dictionary: Dictionary
) -> DataFrame:
    """Count words after segmenting runs by forward maximum matching."""
    usage = sum_word_usage(build_lattice(df, text_col, dictionary), _choose_longest)
    return usage.where(F.col("uses") > 0).select(
        "word", F.col("uses").cast("long").alias("cnt")
    )


def _explode_run_positions(
    df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    return explode_positions(
        df.select(*keep_cols, F.explode(extract_cjk_runs(text_col)).alias("run")),
        F.col("run"),
        keep_cols,
    )


def _choose_longest(lengths: pa.Array) -> pa.Array:
    """Flag the greedy longest matches. Lengths at each position must ascend, starting from 1."""
    flat_lengths = lengths.flatten().to_numpy()
    longest_indices = (
        np.append(np.flatnonzero(flat_lengths == 1)[1:], len(flat_lengths)) - 1
    )
    max_lengths = flat_lengths[longest_indices].tolist()
    match_starts, position = [], 0
    while position < len(max_lengths):
        match_starts.append(position)
        position += max_lengths[position]
    weights = np.zeros(len(flat_lengths))
    weights[longest_indices[match_starts]] = 1
    offsets = lengths.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], weights)
