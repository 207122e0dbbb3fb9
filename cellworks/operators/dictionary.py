"""Dictionary matching in CJK text, implemented as joins between text positions and terms.

A run of CJK text is exploded to one row per character, with the one or two characters at that
position as the join key. A typical dictionary is broadcast, so these rows stream through a single
codegen stage without a shuffle. Larger dictionaries use a salted shuffle join.

All supported CJK characters take three bytes in UTF-8, so runs are byte-sliced in constant time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.text import CHINESE_NUMERALS, CJK_RUN_PATTERN
from cellworks.plans.sizing import broadcast_limit, checkpoint_sized, shuffle_partitions

CHAR_BYTES = 3
ENTRY_OVERHEAD_BYTES = 56
MAX_SALTS = 256

# Runs are padded with a three-byte sentinel on each side. The left one flags a preceding digit.
BOUNDARY_MARKER = "\N{IDEOGRAPHIC SPACE}"
DIGIT_MARKER = "\N{FULLWIDTH DIGIT ZERO}"


def explode_positions(
    df: DataFrame, run: Column, keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Explode ``run`` into one row per character, with its zero-based index in ``pos``.

    A run may be prefixed with the ASCII digit that precedes it, which gets no row but allows a
    unit to match. A null run produces one row with a null ``pos``. Rows also include ``context``
    and ``cursor``, which are used by ``text_at`` and the ``Dictionary`` joins.
    """
    prefixed = F.when(
        has_digit_prefix(run), F.overlay(run, F.lit(DIGIT_MARKER), 1, 1)
    ).otherwise(F.concat(F.lit(BOUNDARY_MARKER), run))
    context = F.concat(prefixed, F.lit(BOUNDARY_MARKER)).cast("binary")
    cursors = F.sequence(
        F.lit(CHAR_BYTES + 1), F.length("context") - CHAR_BYTES, F.lit(CHAR_BYTES)
    )
    return df.select(*keep_cols, context.alias("context")).select(
        "*", F.posexplode_outer(cursors).alias("pos", "cursor")
    )


def has_digit_prefix(run: Column) -> Column:
    """Check whether a run was extracted with a leading digit."""
    return run < BOUNDARY_MARKER


def text_at(
    offset: Column | int | None = None, size: Column | int = CHAR_BYTES
) -> Column:
    """Return ``size`` bytes of text ``offset`` bytes past a position; defaults to its character."""
    start = F.col("cursor") if offset is None else F.col("cursor") + offset
    return F.substring("context", start, F.lit(size)).cast("string")


def is_numeral(char: Column) -> Column:
    return F.lit(CHINESE_NUMERALS).contains(char)


class Dictionary:
    """CJK terms prepared for joining to the output of ``explode_positions``.

    ``lexicon`` has ``term`` and ``kind`` columns: a ``word`` matches anywhere, a ``unit`` (measure
    word) only directly after a numeral or digit. Duplicate terms are allowed. Terms that are null,
    empty or not entirely CJK can never match and are ignored.

    Creating a dictionary runs one job, which checkpoints the distinct terms and collects size
    statistics.
    """

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon
        is_valid = F.col("kind").isin("word", "unit") & F.col("term").rlike(
            rf"\A{CJK_RUN_PATTERN}\z"
        )
        entry_bytes = F.octet_length("term").cast("long") + ENTRY_OVERHEAD_BYTES
        terms = checkpoint_sized(
            lexicon.where(is_valid)
            .groupBy("term")
            .agg(F.bool_and(F.col("kind") == "unit").alias("needs_number"))
            .withColumn(
                "all_numerals", F.translate("term", CHINESE_NUMERALS, "") == ""
            ),
            longest=F.max(F.octet_length("term")),
            bytes_by_pair=F.sum(F.length("term") * entry_bytes),
        )
        self._terms = terms.frame.withColumn(
            "term_key", F.xxhash64(F.substring("term", 1, 2))
        )
        self._reach = (terms.figures["longest"] or 0) + CHAR_BYTES
        max_table_bytes = terms.figures["bytes_by_pair"] or 0
        self.is_broadcast = max_table_bytes <= broadcast_limit(lexicon.sparkSession)

    @classmethod
    def of_kind(cls, lexicon: DataFrame, kind: str) -> Dictionary:
        """Build a dictionary from only the words or only the units of a lexicon."""
        return cls(lexicon.where(F.col("kind") == kind))

    @classmethod
    def empty(cls, spark: SparkSession) -> Dictionary:
        """Build an empty dictionary, which leaves every character as a separate token."""
        return cls(
            spark.range(0).select(F.lit("").alias("term"), F.lit("word").alias("kind"))
        )

    def with_terms(self, positions: DataFrame, how: str = "inner") -> DataFrame:
        """Join each position to every ``term`` that starts there.

        With ``how="left"``, an unmatched position produces one row with a null term. Terms are
        keyed by their first two characters, so a position needs a second probe row only when it
        matches a single-character term.
        """
        positions, terms, salt_matches = self._side_by_side(positions, self._terms)
        term_matches = salt_matches & _term_matches_at()
        unigram_matches = terms.where(F.length("term") == 1).where(
            (F.col("term_key") == F.col("char_key").outer()) & term_matches
        )
        bigram_key = F.xxhash64(text_at(size=2 * CHAR_BYTES))
        probes = F.when(F.col("is_term"), F.lit([True, False])).otherwise(
            F.lit([False])
        )
        join_key = F.when(F.col("is_char"), F.col("char_key")).otherwise(bigram_key)
        return (
            positions.withColumn("char_key", F.xxhash64(text_at()))
            .withColumn("is_term", unigram_matches.exists())
            .withColumn("is_char", F.explode(probes))
            .join(terms, (F.col("term_key") == join_key) & term_matches, how)
            .where(F.col("term").isNotNull() | ~F.col("is_term"))
            .drop("char_key", "is_term", "is_char", "term_key", "term_salt")
        )

    def with_pieces(self, positions: DataFrame) -> DataFrame:
        """Emit a ``word`` row for each position's character and each longer term starting there."""
        multi_char_terms = self._terms.where(F.length("term") > 1)
        positions, terms, salt_matches = self._side_by_side(positions, multi_char_terms)
        bigram_key = F.when(~F.col("is_char"), F.xxhash64(text_at(size=2 * CHAR_BYTES)))
        return (
            positions.withColumn("is_char", F.explode(F.lit([True, False])))
            .join(
                terms,
                (F.col("term_key") == bigram_key) & salt_matches & _term_matches_at(),
                "left",
            )
            .where(F.col("is_char") | F.col("term").isNotNull())
            .withColumn("word", F.coalesce("term", text_at()))
        )

    def with_bridges(self, positions: DataFrame) -> DataFrame:
        """Add ``bridged``: whether a single term spans both a position and the previous one.

        Terms are keyed by each of their character bigrams, so a position inside a match can be
        detected without grouping it with the rest of its run.
        """
        bigrams = (
            self._terms.where(F.length("term") > 1)
            .withColumn("lead", F.explode(F.sequence(F.lit(1), F.length("term") - 1)))
            .withColumn(
                "term_key", F.xxhash64(F.substring("term", F.col("lead"), F.lit(2)))
            )
            .withColumn("shift", F.col("lead") * -CHAR_BYTES)
        )
        positions, bigrams, salt_matches = self._side_by_side(positions, bigrams)
        spanning_terms = bigrams.where(
            (F.col("term_key") == F.xxhash64(text_at(-CHAR_BYTES, 2 * CHAR_BYTES)))
            & salt_matches
            & (F.col("lead") <= F.col("pos").outer())
            & _term_matches_at(F.col("shift"))
        )
        return positions.withColumn("bridged", spanning_terms.exists())

    def _side_by_side(
        self, positions: DataFrame, terms: DataFrame
    ) -> tuple[DataFrame, DataFrame, Column]:
        """Prepare both sides of a broadcast or salted join and return them with the salt condition.

        Before a shuffle, each position's context is trimmed to the range a term could cover,
        so that a long run is not shuffled once per character.
        """
        if self.is_broadcast:
            return positions, F.broadcast(terms), F.lit(True)
        cursor = F.least("cursor", F.lit(self._reach + 1))
        trimmed_context = F.substring(
            "context", F.col("cursor") - cursor + 1, F.lit(2 * self._reach)
        )
        n_salts = min(MAX_SALTS, shuffle_partitions(positions.sparkSession))
        salt = F.spark_partition_id() % n_salts
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        return (
            positions.withColumns(
                {"context": trimmed_context, "cursor": cursor, "place_salt": salt}
            ),
            terms.withColumn("term_salt", all_salts).hint("merge"),
            F.col("place_salt") == F.col("term_salt"),
        )


def _term_matches_at(offset: Column | None = None) -> Column:
    prev_char = text_at(-CHAR_BYTES if offset is None else offset - CHAR_BYTES)
    text_matches = F.startswith(text_at(offset, F.octet_length("term")), "term")
    return text_matches & (
        ~F.col("needs_number")
        | F.lit(CHINESE_NUMERALS + DIGIT_MARKER).contains(prev_char)
    )
