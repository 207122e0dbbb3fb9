"""Terms that mix Latin letters or digits with a CJK script, such as ``t恤`` or ``3万``.

Segmenting each script separately never produces them. Each contains a script boundary (``seam``),
two adjacent characters of different scripts, which is the join key between texts and terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.text import (
    LATIN,
    CJK_CHAR_CLASS,
    CJK_RANGES,
    RegexMatches,
    TokenRules,
)
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import checkpoint_sized

_ALPHANUMERIC = "a-z0-9ß-öø-ÿ"
_SPAN_PATTERN = f"[{_ALPHANUMERIC}{CJK_CHAR_CLASS}]++"
_FIRST_SCRIPT_PATTERN = rf"\A(?:[{_ALPHANUMERIC}]++|[{CJK_CHAR_CLASS}]++)"
_MIN_UNSPACED_CHAR = chr(min(CJK_RANGES)[0])


class MixedScriptTerms:
    """The distinct normalized terms that contain both scripts and no other characters.

    ``terms`` has a ``term`` column; null and single-script terms are ignored.
    """

    def __init__(self, terms: DataFrame, spelling: TokenRules = LATIN):
        word, prefix_length = F.col("word"), F.col("lead")
        self._spelling = spelling
        self._terms = checkpoint_sized(
            terms.select(spelling.fold("term").alias("word"))
            .withColumn(
                "lead", F.length(F.regexp_extract(word, _FIRST_SCRIPT_PATTERN, 0))
            )
            .where(
                word.rlike(rf"\A{_SPAN_PATTERN}\z") & (prefix_length < F.length(word))
            )
            .distinct()
            .withColumn("seam", F.substring(word, prefix_length, 2)),
            longest=F.max(F.length(word)),
        )

    def find(
        self, df: DataFrame, text_col: str, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` and ``word`` for each occurrence, including overlapping ones."""
        max_length = self._terms.figures["longest"] or 0
        pos = F.col("place")
        prev_char = F.get("chars", pos - 1)
        offset = F.greatest(pos - max_length, F.lit(0))
        span = F.explode(
            RegexMatches(self._spelling.fold(text_col), _SPAN_PATTERN).words()
        )
        boundaries = (
            df.select(*keep_cols, span.alias("stretch"))
            .where(F.col("stretch").rlike(f"{_FIRST_SCRIPT_PATTERN}."))
            .select(*keep_cols, F.split("stretch", "").alias("chars"))
            .select("*", F.posexplode("chars").alias("place", "char"))
            .where(
                (prev_char < _MIN_UNSPACED_CHAR) != (F.col("char") < _MIN_UNSPACED_CHAR)
            )
            .select(
                *keep_cols,
                F.concat(prev_char, "char").alias("seam"),
                F.array_join(F.slice("chars", offset + 1, 2 * max_length), "").alias(
                    "nearby"
                ),
                (pos - offset).alias("before_seam"),
            )
        )
        start = F.col("before_seam") - F.col("lead") + 1
        is_match = (start > 0) & (
            F.substring("nearby", start, F.length("word")) == F.col("word")
        )
        return (
            lookup_join(boundaries, self._terms, ["seam"])
            .where(is_match)
            .select(*keep_cols, "word")
        )

    def count(self, df: DataFrame, text_col: str, file_col: str) -> DataFrame:
        """Return every term as ``word``, with its occurrence count ``cnt`` and ``file_count``."""
        counts = (
            self.find(df, text_col, [file_col])
            .groupBy("word")
            .agg(
                F.count("*").alias("cnt"),
                F.count_distinct(file_col).alias("file_count"),
            )
        )
        return self._terms.frame.select("word").join(counts, "word", "left").fillna(0)
