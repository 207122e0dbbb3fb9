"""Word count and segmentation queries over the collected text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import PAYLOAD_COLUMN
from cellworks.functions.text import (
    ASCII,
    LATIN,
    NO_ALPHABET,
    CHINESE_NUMERALS,
    CJK_CHAR_CLASS,
)
from cellworks.jobs.index import build_index
from cellworks.jobs.word_count import increment_counts, store_counts
from cellworks.operators import counts, segmentation, sketches
from cellworks.operators.classic import classic_word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.index import cells_to_entries
from cellworks.operators.lines import LINE_KEY
from cellworks.operators.mixed_terms import MixedScriptTerms
from cellworks.operators.rows import to_rows_with_any_column
from cellworks.operators.tokens import tokenize_with_positions, tokenize
from cellworks.plans.sizing import ensure_parallelism
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import (
    JULY_1,
    JUNE_1,
    CampusContext,
    not_written_before,
    written_before,
)

# Mixed-script terms to match in addition to those in the lexicon.
ADDED_MIXED_TERMS = ["T恤", "A一", "3万", "1分钟"]

_RUNS_CTE_TEMPLATE = """
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM {lines}),
    texts AS (SELECT id, line AS text FROM numbered),
    runs AS MATERIALIZED"""
_DELIVERED_RUNS = _RUNS_CTE_TEMPLATE.format(lines="text_lines") + sql.regex_matches(
    sql.RUN_PATTERN
)
_DISTINCT_RUNS = _RUNS_CTE_TEMPLATE.format(
    lines=sql.DISTINCT_LINES
) + sql.regex_matches(sql.RUN_PATTERN)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every Chinese and Latin-script token in the collected lines."""
    campus = CampusContext(spark, data_dir)
    return counts.word_count(campus.delivered_lines(), "line", campus.dictionary())


WORD_COUNT_SQL = f"SELECT * FROM {sql.WORD_COUNTS}"


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every token occurrence with its line and position, including overlapping tokens."""
    campus = CampusContext(spark, data_dir)
    return tokenize_with_positions(
        campus.distinct_lines(), "line", campus.dictionary(), LINE_KEY
    )


TOKENIZE_LINES_SQL = (
    f"SELECT file_id, byte_offset, start_pos, word FROM {sql.DISTINCT_TOKENS}"
)


def word_count_latin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, numbers and mixed tokens in the documents, preserving accented letters."""
    documents = ensure_parallelism(CampusContext(spark, data_dir).read("documents"))
    return counts.alphabetic_word_count(documents, "text", LATIN)


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in the documents, treating only a-z as letters."""
    documents = ensure_parallelism(CampusContext(spark, data_dir).read("documents"))
    return counts.alphabetic_word_count(documents, "text", ASCII)


def _document_word_count_sql(letters: str) -> str:
    return f"""
        SELECT word, count(*) AS cnt
        FROM (SELECT unnest(regexp_extract_all(text, '[{letters}]+')
                            || regexp_extract_all(text, '{sql.NUMBER_PATTERN}')
                            || [t FOR t IN regexp_extract_all(text, '{sql.mixed_token_pattern(letters)}')
                                IF NOT regexp_full_match(t, '[{letters}]+|{sql.NUMBER_PATTERN}')]) AS word
              FROM (SELECT {sql.folded("text", letters)} AS text FROM documents))
        GROUP BY word"""


WORD_COUNT_LATIN_SQL = _document_word_count_sql(sql.LATIN_LETTERS)
WORD_COUNT_ASCII_SQL = _document_word_count_sql("a-z")


def word_count_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using legacy segmenter rules, for compatibility with existing count tables."""
    campus = CampusContext(spark, data_dir)
    return classic_word_count(campus.read("text_lines"), "line", campus.dictionary())


def count_mixed_script_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and files for each term that mixes Latin letters or digits with Chinese."""
    campus = CampusContext(spark, data_dir)
    extra_terms = spark.range(1).select(F.explode(F.lit(ADDED_MIXED_TERMS)))
    lexicon_terms = campus.read("lexicon").where(F.col("kind") == "word").select("term")
    return MixedScriptTerms(lexicon_terms.union(extra_terms)).count(
        campus.delivered_lines(), "line", "file_id"
    )


COUNT_MIXED_SCRIPT_TERMS_SQL = f"""
    WITH terms AS (
        SELECT DISTINCT {sql.folded("term")} AS word
        FROM (SELECT term FROM lexicon WHERE kind = 'word' UNION SELECT unnest({ADDED_MIXED_TERMS}))
        WHERE regexp_full_match(word, '[{sql.LATIN_LETTERS}0-9{CJK_CHAR_CLASS}]+')
          AND NOT regexp_full_match(word, '[{sql.LATIN_LETTERS}0-9]+|{sql.RUN_PATTERN}')),
    hits AS (
        SELECT word, file_id, len([i FOR i IN range(length(text))
                                   IF substr(text, i + 1, length(word)) = word]) AS n
        FROM (SELECT file_id, {sql.folded("line")} AS text FROM text_lines)
        JOIN terms ON contains(text, word))
    SELECT word, coalesce(sum(n), 0)::BIGINT AS cnt, count(DISTINCT file_id) AS file_count
    FROM terms LEFT JOIN hits USING (word) GROUP BY word"""


def segment_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all dictionary matches in CJK text, plus the characters not covered by any match."""
    campus = CampusContext(spark, data_dir)
    return (
        segmentation.segment(
            campus.delivered_lines(), "line", campus.dictionary("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("cnt"), F.bool_or("in_dictionary").alias("in_dictionary")
        )
    )


SEGMENT_BY_DICTIONARY_SQL = f"""
    WITH {_DELIVERED_RUNS}, spans AS MATERIALIZED {sql.term_matches("word")}
    SELECT word, count(*) AS cnt, true AS in_dictionary FROM spans GROUP BY word
    UNION ALL
    SELECT word, count(*), false
    FROM {sql.characters("runs")} ANTI JOIN {sql.characters("spans")} USING (id, pos)
    GROUP BY word"""


def character_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each Chinese, Japanese and Korean character."""
    return segmentation.count_characters(
        CampusContext(spark, data_dir).delivered_lines(), "line"
    )


CHARACTER_COUNT_SQL = f"""
    WITH {_DELIVERED_RUNS}
    SELECT word, count(*) AS cnt FROM {sql.characters("runs")} GROUP BY word"""


def count_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Chinese numerals and the measure words that follow a number."""
    campus = CampusContext(spark, data_dir)
    quantities = segmentation.extract_quantities(
        campus.delivered_lines(), "line", campus.dictionary("unit")
    )
    return quantities.groupBy("kind", "word").agg(F.count("*").alias("cnt"))


COUNT_QUANTITIES_SQL = f"""
    WITH {_DELIVERED_RUNS}
    SELECT 'numeral' AS kind, word, count(*) AS cnt
    FROM {sql.regex_matches(f"[{CHINESE_NUMERALS}]+")} GROUP BY word
    UNION ALL
    SELECT 'unit', word, count(*) FROM {sql.term_matches("unit")} JOIN texts USING (id)
    WHERE pos > 0 AND regexp_matches(substr(text, pos, 1), '[0-9０-９{CHINESE_NUMERALS}]')
    GROUP BY word"""


def segment_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using longest-match segmentation, which assigns each character to one word."""
    campus = CampusContext(spark, data_dir)
    return segmentation.count_longest_matches(
        campus.delivered_lines(), "line", campus.dictionary("word")
    )


SEGMENT_LONGEST_MATCH_SQL = f"""
    WITH RECURSIVE {_DELIVERED_RUNS},
    longest AS MATERIALIZED (
        SELECT id, pos, max(word) AS word
        FROM (SELECT * FROM {sql.term_matches("word")}
              UNION ALL SELECT * FROM {sql.characters("runs")})
        GROUP BY id, pos),
    cut AS (
        SELECT * FROM longest SEMI JOIN runs USING (id, pos)
        UNION ALL
        SELECT longest.* FROM cut
        JOIN longest ON longest.id = cut.id AND longest.pos = cut.pos + length(cut.word))
    SELECT word, count(*) AS cnt FROM cut GROUP BY word"""


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each file's CJK text covered by the dictionary."""
    campus = CampusContext(spark, data_dir)
    return segmentation.coverage(
        campus.distinct_lines(), "line", campus.dictionary("word"), "file_id"
    )


DICTIONARY_COVERAGE_SQL = f"""
    WITH {_DISTINCT_RUNS},
    covered AS (SELECT DISTINCT id, pos, 1 AS hit FROM {sql.characters(sql.term_matches("word"))})
    SELECT file_id, count(word) AS run_chars, count(hit) AS covered_chars,
           covered_chars / nullif(run_chars, 0) AS coverage
    FROM numbered LEFT JOIN {sql.characters("runs")} USING (id) LEFT JOIN covered USING (id, pos)
    GROUP BY file_id"""


def dictionary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts that change when user terms are added to the base dictionary."""
    campus = CampusContext(spark, data_dir)
    lines = campus.delivered_lines()
    base_dictionary = Dictionary(
        campus.read("lexicon").where(F.col("origin") == "base")
    )
    return counts.diff_word_counts(
        counts.word_count(lines, "line", base_dictionary, spelling=NO_ALPHABET),
        counts.word_count(lines, "line", campus.dictionary(), spelling=NO_ALPHABET),
    )


DICTIONARY_CHANGE_IMPACT_SQL = f"""
    SELECT word, coalesce(base.cnt, 0) AS cnt_before, coalesce(whole.cnt, 0) AS cnt_after
    FROM (SELECT word, count(*) AS cnt
          FROM {sql.tokens("text_lines", "(SELECT * FROM lexicon WHERE origin = 'base')")}
          GROUP BY word) AS base
    FULL JOIN {sql.WORD_COUNTS} AS whole USING (word)
    WHERE cnt_before <> cnt_after"""


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts for text written before June, then increment them with the rest."""
    campus = CampusContext(spark, data_dir)
    lines = campus.delivered_lines()
    dictionary = campus.dictionary()
    old_lines = lines.where(written_before(JUNE_1))
    new_lines = lines.where(not_written_before(JUNE_1))
    table = campus.new_table("wordcount")
    store_counts(counts.word_count(old_lines, "line", dictionary), table, JUNE_1)
    increment_counts(counts.word_count(new_lines, "line", dictionary), table, JULY_1)
    return table.read().select(F.col("row_key").alias("word"), "ts", "value")


WORD_COUNT_INCREMENTAL_SQL = f"""
    WITH counts AS (
        SELECT word, count(*) AS total, count(*) FILTER (epoch_us(written_at) < {JUNE_1}000) AS old
        FROM {sql.DELIVERED_TOKENS} GROUP BY word)
    SELECT word, {JUNE_1}::BIGINT AS ts, old::VARCHAR AS value FROM counts WHERE old > 0
    UNION ALL SELECT word, {JULY_1}, total::VARCHAR FROM counts WHERE total > old"""


def index_words_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts in a table, then index the count column for lookups by frequency."""
    table = CampusContext(spark, data_dir).new_table("wordcount")
    store_counts(word_count(spark, data_dir), table, JULY_1)
    return cells_to_entries(
        build_index(table, [PAYLOAD_COLUMN], ts=JULY_1).read()
    ).drop("ts")


INDEX_WORDS_BY_COUNT_SQL = f"""
    SELECT cnt || '_' || word AS index_key, word AS source_key FROM {sql.WORD_COUNTS}"""


def word_count_of_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct rows for each word in the students' latest remarks."""
    campus = CampusContext(spark, data_dir)
    remarks = to_rows_with_any_column(
        campus.read("student"), {"remark": "information:remark"}
    )
    return counts.word_count_with_row_count(
        remarks, "remark", campus.dictionary(), "row_key"
    )


WORD_COUNT_OF_COLUMN_SQL = f"""
    SELECT word, count(*) AS cnt, count(DISTINCT row_key) AS row_count
    FROM {sql.tokens(sql.latest_value("information:remark", "line"))} GROUP BY word"""


def top_words_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 50 most frequent words in each channel."""
    campus = CampusContext(spark, data_dir)
    channel_counts = counts.word_count(
        campus.delivered_lines(), "line", campus.dictionary(), ["channel"]
    )
    return counts.top_words(channel_counts, "channel", 50)


TOP_WORDS_PER_CHANNEL_SQL = f"""
    SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY cnt DESC, word) AS word_rank,
           word, cnt, cnt / sum(cnt) OVER (PARTITION BY channel) AS share
    FROM (SELECT channel, word, count(*) AS cnt FROM {sql.DELIVERED_TOKENS} GROUP BY ALL)
    QUALIFY word_rank <= 50"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per channel and overall, to size the count table up front."""
    campus = CampusContext(spark, data_dir)
    tokens = tokenize(
        campus.delivered_lines(), "line", campus.dictionary(), ["channel"]
    )
    return sketches.estimate_vocabulary(tokens, "channel")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of all tokens, without a full word count."""
    campus = CampusContext(spark, data_dir)
    return sketches.estimate_frequent_words(
        tokenize(campus.delivered_lines(), "line", campus.dictionary())
    )
