"""Check that per-task data and shuffle volume stay bounded relative to the input size."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellworks.learning.topics import learn_topics
from cellworks.operators.classic import classic_word_count
from cellworks.operators.pairs import count_bigrams, find_collocations
from cellworks.operators.search import extract_keywords
from cellworks.plans import joins
from cellworks.plans.settings import overriding
from cellworks.plans.sizing import BROADCAST_LIMIT_SETTING, TEXT_BYTES_PER_TASK_SETTING
from cellworks.queries import search
from cellworks.queries.campus import SCHEMAS, CampusContext
from tests.support import assert_matches_sql, frame, rows, stages_run


@pytest.fixture
def tasks(spark):
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def campus(spark, tmp_path, tasks):
    """Yield a context over synthetic text, with bytes per task set to require ``tasks`` tasks."""
    rng = random.Random(0)
    words = ["".join(rng.sample("abcdefghij", 5)) for _ in range(80)]
    weights = [1 / rank for rank in range(1, 81)]
    lines = [
        (n % 40, n, " ".join(rng.choices(words, weights, k=6))) for n in range(400)
    ]
    frame(spark, lines, SCHEMAS["text_lines"]).write.parquet(
        f"{tmp_path}/text_lines.parquet"
    )
    lexicon = frame(spark, [("数据", "word", "base")], SCHEMAS["lexicon"])
    lexicon.write.parquet(f"{tmp_path}/lexicon.parquet")
    size_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("text_lines.parquet/*.parquet")
    )
    with overriding(spark, {TEXT_BYTES_PER_TASK_SETTING: str(size_bytes // tasks)}):
        yield CampusContext(spark, str(tmp_path))


def min_task_count(stages):
    """Return the minimum task count among stages with large shuffle reads (400+ records)."""
    return min(
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 400
    )


def test_topic_iterations_do_not_reshuffle_common_words_with_large_vocabulary(
    spark, monkeypatch
):
    doc = F.col("id") % 500
    position = F.floor(F.col("id") / 500)
    word = F.when(position < 10, F.concat(F.lit("rare"), "id"))
    word = word.otherwise(F.concat_ws("-", doc % 2, position))
    counts = spark.range(50_000).select(
        doc.alias("doc"), word.alias("word"), F.lit(1).alias("cnt")
    )
    monkeypatch.setattr(joins, "MAX_COMMON_KEYS", 1000)
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "100000"}), stages_run(
        spark
    ) as stages:
        assignments = rows(learn_topics(counts, "doc", topics=2).assignments)
    assert [topic for _, _, topic in assignments] in ([0, 1] * 250, [1, 0] * 250)
    assert sum(stage.shuffleWriteRecords() >= 50_000 for stage in stages) <= 1


def test_classic_word_count_parallelism_scales_with_input(spark, campus, tasks):
    lines = campus.read("text_lines")
    with stages_run(spark) as stages:
        counts = dict(classic_word_count(lines, "line", campus.dictionary()).collect())
    assert counts == Counter(
        word for row in lines.collect() for word in row.line.split()
    )
    assert min_task_count(stages) >= tasks


def test_word_index_parallelism_scales_with_input(spark, campus, tasks, tmp_path):
    with stages_run(spark) as stages:
        index = search.build_word_index(spark, str(tmp_path))
    assert_matches_sql(index, tmp_path, search.BUILD_WORD_INDEX_SQL)
    assert min_task_count(stages) >= tasks
    assert campus.distinct_lines().rdd.getNumPartitions() == tasks


def test_bigram_count_parallelism_scales_with_input(spark, campus, tasks, tmp_path):
    bigrams = count_bigrams(campus.read("text_lines"), "line", campus.dictionary())
    with stages_run(spark) as stages:
        collocations = find_collocations(bigrams, min_count=3)
    assert_matches_sql(collocations, tmp_path, search.ADJACENT_WORD_PAIRS_SQL)
    assert min_task_count(stages) >= tasks


def test_common_and_rare_keyword_ranking_parallelism_scales_with_input(
    spark, campus, tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_COMMON_KEYS", 80)
    with stages_run(spark) as stages:
        keywords = extract_keywords(campus.read("text_lines"), campus.dictionary())
        assert_matches_sql(keywords, tmp_path, search.FILE_KEYWORDS_SQL)
    assert min_task_count(stages) >= tasks
