"""Full-text search, keyword extraction and collocation queries over the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellworks.operators import pairs, search
from cellworks.operators.centrality import rank_nodes
from cellworks.plans.sizing import text_sized_shuffles
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import CampusContext
from cellworks.sources.datasets import Dataset

_SEARCH_WORDS = f"""(
    SELECT DISTINCT search_id, word
    FROM {sql.tokens("(SELECT search_id, phrase AS line FROM searches)")})"""


def build_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an inverted index, sorted by word and file ID."""
    campus = CampusContext(spark, data_dir)
    postings = search.build_postings(campus.read("text_lines"), campus.dictionary())
    index = Dataset(spark, campus.new_path("word_index"))
    with text_sized_shuffles(postings):
        index.replace(postings.orderBy("word", "file_id"))
    return index.read()


BUILD_WORD_INDEX_SQL = f"""
    SELECT word, file_id, count(*) AS cnt, count(DISTINCT byte_offset) AS line_count,
           min(byte_offset) AS first_offset
    FROM {sql.DISTINCT_TOKENS} GROUP BY word, file_id"""


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the lines that contain all of its terms."""
    campus = CampusContext(spark, data_dir)
    return search.find_lines_with_all_words(
        campus.delivered_lines(), campus.read("searches"), campus.dictionary()
    )


KEYWORD_SEARCH_SQL = f"""
    SELECT search_id, file_id, byte_offset
    FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS needed FROM {_SEARCH_WORDS})
    JOIN {sql.DISTINCT_TOKENS} USING (word)
    GROUP BY search_id, file_id, byte_offset, needed
    HAVING count(DISTINCT word) = needed"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files by BM25 score for each saved search."""
    campus = CampusContext(spark, data_dir)
    return search.rank_files_by_bm25(
        campus.read("text_lines"), campus.read("searches"), campus.dictionary()
    )


RANKED_SEARCH_SQL = f"""
    WITH postings AS MATERIALIZED (
        SELECT file_id, word, count(*) AS tf, sum(count(*)) OVER (PARTITION BY file_id) AS len,
               count(*) OVER (PARTITION BY word) AS df, count(DISTINCT file_id) OVER () AS n,
               sum(count(*)) OVER () AS total
        FROM {sql.DISTINCT_TOKENS} GROUP BY file_id, word),
    scores AS (
        SELECT search_id, file_id,
               sum(ln(1 + (n - df + 0.5) / (df + 0.5))
                   * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * (len / (total / n))))) AS score
        FROM postings JOIN {_SEARCH_WORDS} USING (word) GROUP BY search_id, file_id)
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id
                              ORDER BY round(score, 6) DESC, file_id) AS hit_rank,
           file_id, score
    FROM scores QUALIFY hit_rank <= 10"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each file's top 5 keywords by TF-IDF score."""
    campus = CampusContext(spark, data_dir)
    return search.extract_keywords(campus.read("text_lines"), campus.dictionary())


FILE_KEYWORDS_SQL = f"""
    WITH scores AS (
        SELECT file_id, word,
               count(*) * ln(count(DISTINCT file_id) OVER ()
                             / count(*) OVER (PARTITION BY word)) AS score
        FROM {sql.DISTINCT_TOKENS} WHERE length(word) > 1 GROUP BY file_id, word)
    SELECT file_id,
           row_number() OVER (PARTITION BY file_id
                              ORDER BY round(score, 6) DESC, word) AS word_rank,
           word, score
    FROM scores QUALIFY word_rank <= 5"""


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: bigrams that occur at least three times, with their lift."""
    return pairs.find_collocations(
        _count_line_bigrams(CampusContext(spark, data_dir)), min_count=3
    )


ADJACENT_WORD_PAIRS_SQL = f"""
    WITH words AS MATERIALIZED (
        SELECT id, word, start_pos,
               length(text) - length(ltrim(substr(text, start_pos + length(word) + 1),
                                           '{pairs.SPACES}')) AS next_pos
        FROM {sql.tokens("(SELECT line, line AS text FROM text_lines)")} WHERE length(word) > 1),
    counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n, count(*) OVER () AS total
                FROM words)
    SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt,
           cnt::DOUBLE * a.total / (a.n::DOUBLE * b.n) AS lift
    FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.next_pos = b.start_pos
    GROUP BY a.word, b.word, a.n, b.n, a.total HAVING cnt >= 3"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by centrality in the bigram co-occurrence graph."""
    graph = pairs.build_cooccurrence_graph(
        _count_line_bigrams(CampusContext(spark, data_dir))
    )
    return rank_nodes(graph).withColumnRenamed("node", "word")


def _count_line_bigrams(campus: CampusContext) -> DataFrame:
    return pairs.count_bigrams(campus.read("text_lines"), "line", campus.dictionary())
