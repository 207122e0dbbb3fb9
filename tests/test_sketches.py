from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellworks.operators.sketches import (
    KeyBloomFilter,
    estimate_vocabulary,
    estimate_frequent_words,
    estimate_split_keys,
)
from cellworks.queries import indexes, scans, words, writes
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import CITY
from tests.support import frame, rows, run_sql, read_table_rows


@pytest.fixture(autouse=True)
def several_merge_groups(monkeypatch):
    monkeypatch.setattr("cellworks.operators.sketches.SKETCHES_PER_MERGE", 3)


def test_vocabulary_estimates_for_overlapping_groups(spark):
    tokens = spark.range(300_000).select(
        F.when(F.col("id") < 150_000, "a").alias("channel"),
        (F.col("id") % 200_000).cast("string").alias("word"),
    )
    assert rows(estimate_vocabulary(tokens, "channel")) == [
        ("all", None, 300_000, pytest.approx(200_000, rel=0.03)),
        ("channel", None, 150_000, pytest.approx(150_000, rel=0.03)),
        ("channel", "a", 150_000, pytest.approx(150_000, rel=0.03)),
    ]


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id % 1000 == 0, "just frequent")
        .when(row_id % 2002 == 1, "just rare")
        .when(row_id % 10 == 4, "common")
        .otherwise(row_id.cast("string"))
    )
    assert rows(
        estimate_frequent_words(spark.range(1_000_000).select(word.alias("word")))
    ) == [
        ("common", pytest.approx(100_000, abs=500), 1_000_000),
        ("just frequent", pytest.approx(1000, abs=500), 1_000_000),
    ]


def test_split_keys_partition_hot_prefix_evenly(spark):
    total = 600_000
    keys = spark.range(total).select(F.format_string("city_%07d", "id").alias("key"))
    splits = rows(estimate_split_keys(keys, "key", 16))
    assert [i for i, _ in splits] == list(range(1, 16))
    for i, key in splits:
        assert int(key.removeprefix("city_")) == pytest.approx(
            i * total / 16, abs=total / 100
        )


@pytest.mark.parametrize(
    ("keys", "expected"), [("", ""), ("aa", "aaa"), ("ab", "aab"), ("abcdefgh", "bdf")]
)
def test_split_keys_for_small_inputs(spark, keys, expected):
    assert rows(
        estimate_split_keys(frame(spark, zip(keys), "key STRING"), "key", 4)
    ) == list(enumerate(expected, 1))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select("id", F.col("id").cast("string").alias("key"))
    membership = KeyBloomFilter.build(keys.where("id < 50000"), "key").probe(
        keys, "key"
    )
    positives = Counter(
        int(key) < 50_000 for key, _ in membership.where("maybe_present").collect()
    )
    assert positives[True] == 50_000 and positives[False] < 500


def test_text_estimates_match_exact_results_on_campus_data(spark, odd_dir):
    exact = {
        row["word"]: row["cnt"]
        for row in run_sql(odd_dir, words.WORD_COUNT_SQL).to_pylist()
    }
    total = sum(exact.values())
    frequent = sorted(
        (word, cnt, total) for word, cnt in exact.items() if cnt * 1000 >= total
    )
    assert rows(words.approx_frequent_words(spark, odd_dir)) == frequent
    overall = rows(words.approx_vocabulary_size(spark, odd_dir))[0]
    assert overall == ("all", None, total, pytest.approx(len(exact), rel=0.02))


def test_table_estimates_match_exact_results_on_campus_data(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"""SELECT family, qualifier, count(*), count(DISTINCT value) FROM {sql.newest("student")}
            GROUP BY ALL ORDER BY ALL""",
    )
    assert rows(scans.approx_column_cardinality(spark, odd_dir)) == [
        tuple(r.values()) for r in exact.to_pylist()
    ]
    source, target = (
        {row["row_key"] for row in read_table_rows(odd_dir, t)}
        for t in ("student", "cstudent")
    )
    membership = dict(writes.approx_row_membership(spark, odd_dir).collect())
    assert set(membership) == source and all(membership[key] for key in source & target)
    splits = [key for _, key in rows(indexes.approx_index_split_keys(spark, odd_dir))]
    keys = run_sql(odd_dir, f"FROM {sql.index(CITY)} ORDER BY index_key")[
        "index_key"
    ].to_pylist()
    assert len(splits) == 15 and splits == sorted(splits)
    for i, key in enumerate(splits, 1):
        assert abs(keys.index(key) + 1 - i * len(keys) / 16) <= len(keys) / 100 + 1
