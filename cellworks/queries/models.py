"""Queries that train models on the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.learning.classifier import TextClassifier
from cellworks.learning.new_terms import to_lexicon, discover_terms
from cellworks.learning.topics import learn_topics
from cellworks.learning.word_vectors import learn_word_vectors
from cellworks.learning.word_weights import learn_word_weights
from cellworks.operators.counts import word_count
from cellworks.operators.lines import LINE_IN_BLOCK, LINE_KEY, distinct_lines
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import (
    MAY_1,
    CampusContext,
    not_written_before,
    written_before,
)
from cellworks.sources.datasets import Dataset


def learn_new_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover out-of-vocabulary terms and save them as a supplementary lexicon."""
    campus = CampusContext(spark, data_dir)
    terms = discover_terms(campus.distinct_lines(), "line", campus.read("lexicon"))
    added_lexicon = Dataset(spark, campus.new_path("added_lexicon"))
    added_lexicon.replace(to_lexicon(terms))
    return added_lexicon.read().select("term", "cnt", "cohesion", "variety")


LEARN_NEW_TERMS_SQL = f"""
    WITH runs AS (
        SELECT '^' || unnest(regexp_extract_all(line, '{sql.RUN_PATTERN}')) || '$' AS run
        FROM {sql.DISTINCT_LINES}),
    grams AS MATERIALIZED (
        SELECT substr(run, i, n) AS term, count(*) AS cnt,
               least(count(DISTINCT run[i - 1]), count(DISTINCT run[i + n])) AS variety
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS n
              FROM (SELECT run, unnest(range(2, length(run))) AS i FROM runs))
        WHERE i + n <= length(run) GROUP BY term)
    SELECT g.term, g.cnt,
           min(g.cnt::DOUBLE * (SELECT sum(length(run) - 2) FROM runs)
               / (a.cnt::DOUBLE * b.cnt)) AS cohesion,
           g.variety
    FROM (SELECT *, unnest(range(1, length(term))) AS cut
          FROM grams ANTI JOIN lexicon USING (term) WHERE cnt >= 5 AND variety >= 3) AS g
    JOIN grams AS a ON a.term = substr(g.term, 1, cut)
    JOIN grams AS b ON b.term = substr(g.term, cut + 1)
    GROUP BY g.term, g.cnt, g.variety HAVING cohesion >= 50"""


def learn_segmentation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dictionary word probabilities, splitting counts between overlapping matches."""
    campus = CampusContext(spark, data_dir)
    weights = learn_word_weights(
        campus.delivered_lines(), "line", campus.dictionary("word"), iterations=5
    )
    return weights.where(F.col("expected_cnt") >= 0.01)


def learn_channel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labeled lines from before May and predict channels for the rest."""
    campus = CampusContext(spark, data_dir)
    lines = campus.read("text_lines")
    training_df = distinct_lines(
        lines.where(F.col("channel").isNotNull() & written_before(MAY_1))
    )
    scoring_df = distinct_lines(
        lines.where(F.col("channel").isNull() | not_written_before(MAY_1))
    )
    model = TextClassifier.train(training_df, "line", "channel", campus.dictionary())
    predictions = model.predict(scoring_df, "line", LINE_IN_BLOCK, "predicted_channel")
    return predictions.select(*LINE_KEY, "channel", "predicted_channel")


def learn_file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the files into at most 16 topics and save each topic's top 10 words."""
    campus = CampusContext(spark, data_dir)
    counts = word_count(
        campus.distinct_lines(), "line", campus.dictionary(), by=["file_id"]
    )
    topics = learn_topics(counts, "file_id", topics=16, words_per_topic=10)
    Dataset(spark, campus.new_path("topic_words")).replace(topics.leading_words)
    return topics.assignments


def learn_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each frequent word's 10 nearest neighbors by word vector, for query expansion."""
    campus = CampusContext(spark, data_dir)
    vectors = learn_word_vectors(campus.delivered_lines(), "line", campus.dictionary())
    return vectors.closest(k=10)
