"""Tokenization of mixed Chinese and Latin-script text, in one pass and without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.text import (
    LATIN,
    CJK_RUN_WITH_DIGIT_PATTERN,
    RegexMatches,
    NumeralRuns,
    TokenRules,
)
from cellworks.operators.dictionary import (
    CHAR_BYTES,
    Dictionary,
    has_digit_prefix,
    is_numeral,
    explode_positions,
    text_at,
)


def tokenize(
    frame: DataFrame,
    text: str,
    dictionary: Dictionary | None = None,
    keep_cols: Sequence[str] = (),
    spelling: TokenRules = LATIN,
) -> DataFrame:
    """Return one row per token occurrence, with ``keep_cols`` and ``word``. Supports streaming.

    Case and width are normalized first. Tokens may overlap, and each span of text is emitted once:

    * alphabetic text yields words, numbers and mixed tokens, so ``Win7`` becomes win, 7 and win7;
    * CJK text yields every occurrence of a dictionary word, every run of numerals, every
      unit that follows a number, and each character not covered by any of these.

    Without a dictionary, CJK text yields numerals and single characters.
    """
    input_df, aliased_cols = _alias_input_columns(frame, text, keep_cols)
    tokens = _segment_runs(
        pretokenize(input_df, "text", aliased_cols, spelling), dictionary, aliased_cols
    )
    return tokens.drop("start_pos").toDF(*keep_cols, "word")


def tokenize_with_positions(
    frame: DataFrame,
    text: str,
    dictionary: Dictionary | None = None,
    keep_cols: Sequence[str] = (),
    spelling: TokenRules = LATIN,
    ignoring: str = "",
) -> DataFrame:
    """Like ``tokenize``, but add ``start_pos``, the token's zero-based offset in code points.

    Separators listed in ``ignoring`` do not count toward the offset.
    """
    input_df, aliased_cols = _alias_input_columns(frame, text, keep_cols)
    pretokens = pretokenize(
        input_df, "text", aliased_cols, spelling, locate=True, ignoring=ignoring
    )
    return _segment_runs(pretokens, dictionary, aliased_cols).toDF(
        *keep_cols, "start_pos", "word"
    )


def pretokenize(
    frame: DataFrame,
    text: str,
    keep_cols: Sequence[str],
    spelling: TokenRules,
    locate: bool = False,
    ignoring: str = "",
) -> DataFrame:
    """Split text into rows that hold either a complete ``token`` or a ``run`` to be segmented.

    A run includes the preceding digit, if any. With ``locate``, ``start`` is the offset of the
    token or of the run's first CJK character.
    """
    normalized = F.col("folded")
    matchers = {
        "runs": RegexMatches(normalized, CJK_RUN_WITH_DIGIT_PATTERN),
        "numerals": NumeralRuns(normalized),
        **{
            f"pattern_{i}": RegexMatches(normalized, p)
            for i, p in enumerate(spelling.patterns)
        },
    }
    end_offsets = F.array().cast("array<int>")
    if locate:
        end_offsets = F.concat(
            *(
                F.when(F.size(name) > 0, matcher.ends(ignoring)).otherwise(end_offsets)
                for name, matcher in matchers.items()
            )
        )
    pretoken = F.col("piece")
    is_run = F.col("slot") < F.size("runs")
    prefix_length = (is_run & has_digit_prefix(pretoken)).cast("int")
    return (
        frame.select(*keep_cols, spelling.fold(text).alias("folded"))
        .withColumns({name: matcher.words() for name, matcher in matchers.items()})
        .withColumn("ends", end_offsets)
        .select("*", F.posexplode(F.concat(*matchers)).alias("slot", "piece"))
        .select(
            *keep_cols,
            (F.get("ends", "slot") - F.length(pretoken) + prefix_length).alias("start"),
            F.when(~is_run, pretoken).alias("token"),
            F.when(is_run, pretoken).alias("run"),
        )
    )


def _alias_input_columns(
    frame: DataFrame, text: str, keep_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Alias the input columns to avoid name collisions with intermediate columns."""
    aliased_cols = [f"kept_{i}" for i in range(len(keep_cols))]
    return frame.select(*keep_cols, text).toDF(*aliased_cols, "text"), aliased_cols


def _segment_runs(
    pretokens: DataFrame, dictionary: Dictionary | None, keep_cols: Sequence[str]
) -> DataFrame:
    """Match the runs in ``pretokens`` against the dictionary; complete tokens pass through."""
    dictionary = dictionary or Dictionary.empty(pretokens.sparkSession)
    positions = explode_positions(
        pretokens, F.col("run"), [*keep_cols, "start", "token"]
    )
    matches = dictionary.with_terms(dictionary.with_bridges(positions), how="left")
    is_duplicate_numeral = (
        F.col("all_numerals")
        & ~is_numeral(text_at(-CHAR_BYTES))
        & ~is_numeral(text_at(F.octet_length("term")))
    )
    is_uncovered = ~F.col("bridged") & ~is_numeral(text_at())
    should_emit = F.when(
        F.col("term").isNull(), F.col("token").isNotNull() | is_uncovered
    ).otherwise(~is_duplicate_numeral)
    return matches.where(should_emit).select(
        *keep_cols,
        (F.col("start") + F.coalesce("pos", F.lit(0))).cast("long").alias("start_pos"),
        F.coalesce("term", "token", text_at()).alias("word"),
    )
