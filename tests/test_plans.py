"""Tests for the query plan properties that jobs rely on to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellworks.operators.pairs import count_bigrams
from cellworks.operators.reads import get_rows
from cellworks.operators.search import find_lines_with_all_words, build_postings
from cellworks.plans.joins import lookup_join
from cellworks.plans.scratch import ensure_checkpoint_dir
from cellworks.plans.settings import using_defaults, overriding
from cellworks.plans.sizing import checkpoint_sized, estimated_bytes, ensure_parallelism
from cellworks.plans.skew import ROWS_PER_TASK_SETTING, HotKeys
from cellworks.queries import scans, words
from cellworks.queries.campus import (
    JUNE_1,
    CampusContext,
    not_written_before,
    written_before,
)
from cellworks.sources.tables import CellTable
from tests.support import STUDENT_CELLS, cells, executed_plan, frame, rows, rows_scanned


def test_word_count_scans_once_shuffles_once_and_stays_in_jvm(spark, small_dir):
    plan = executed_plan(words.word_count(spark, small_dir))
    assert re.findall(r"FileScan parquet \[(\w+)#\d+\]", plan) == ["line"]
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_count" in plan
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop|Cartesian", plan)


def test_tokenizer_codegen_methods_fit_jit_size_limit(spark, small_dir, capsys):
    tokens = words.tokenize_lines(spark, small_dir)
    tokens.collect()
    tokens.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 4000
    )


def test_column_filter_is_pushed_down(spark, small_dir):
    assert "PushedFilters: [Or(" in executed_plan(
        scans.select_columns(spark, small_dir)
    )


@pytest.mark.parametrize("query", [scans.read_student_names, scans.cells_to_rows])
def test_values_are_read_only_for_requested_cells(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    key_scan, value_scan = sorted(re.findall("FileScan parquet .*", plan), key=len)
    assert re.match(r"FileScan parquet \[row_key#\d+\]", key_scan)
    assert (
        "EqualTo(qualifier,name)" in value_scan
        and "HashAggregate(keys=[row_key" in plan
    )


def test_keyword_search_does_not_shuffle_text(spark, small_dir):
    campus = CampusContext(spark, small_dir)
    lines = campus.read("text_lines")
    searches = campus.read("searches")
    plan = executed_plan(
        find_lines_with_all_words(lines, searches, campus.dictionary())
    )
    (exchange_child,) = re.findall(r" Exchange \w+[pP]artitioning.*\n(.*)", plan)
    assert "partial_collect_set(word" in exchange_child


def test_time_filters_are_pushed_down(spark, small_dir):
    lines = CampusContext(spark, small_dir).delivered_lines()
    old, new = (
        lines.where(predicate(JUNE_1))
        for predicate in (written_before, not_written_before)
    )
    assert "LessThan(written_at" in executed_plan(old)
    assert "Or(GreaterThanOrEqual(written_at" in executed_plan(new)


def test_skewed_load_scans_source_twice(spark, tmp_path, large_data_plans):
    hot_cells = [("guest", "activity", "login", ts % 150, str(ts)) for ts in range(300)]
    cells(spark, STUDENT_CELLS + hot_cells).write.parquet(f"{tmp_path}/raw")
    table = CellTable(spark, f"{tmp_path}/table")
    with rows_scanned(spark) as scanned:
        table.replace(spark.read.parquet(f"{tmp_path}/raw"))
    assert sum(scanned) == 2 * len(STUDENT_CELLS + hot_cells)
    assert rows(table.read()) == sorted(STUDENT_CELLS + hot_cells[-3:])


def test_key_filters_are_pushed_through_merge_on_read(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    table.upsert(cells(spark, STUDENT_CELLS))
    assert "Exchange" not in executed_plan(table.read())
    table.upsert(cells(spark, STUDENT_CELLS))
    assert "StringStartsWith(row_key,s1)" in executed_plan(
        table.read().where("row_key LIKE 's1%'")
    )


def test_read_after_small_upsert_avoids_full_shuffle(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    table.replace(cells(spark, STUDENT_CELLS))
    assert "Exchange" not in executed_plan(table.read_latest())
    updated_cell = ("s1", "information", "name", 300, "Annie")
    table.upsert(cells(spark, [updated_cell]))
    plan_above_join = executed_plan(table.read()).split("LeftAnti")[0]
    assert "Union" in plan_above_join and "Exchange" not in plan_above_join
    assert rows(table.read()) == sorted([*STUDENT_CELLS, updated_cell])
    assert rows(table.read_latest()) == sorted([*STUDENT_CELLS[2:], updated_cell])


def test_small_key_lookup_is_pushed_down(spark, tmp_path):
    table = CellTable(spark, str(tmp_path))
    table.replace(cells(spark, STUDENT_CELLS))
    requests = frame(spark, [(1, "s2"), (2, None)], "request_id BIGINT, row_key STRING")
    assert "StringStartsWith(row_key,s2)" in executed_plan(
        get_rows(table.read(), requests)
    )


def test_tokens_are_regrouped_per_line_without_shuffle(spark, small_dir):
    campus = CampusContext(spark, small_dir)
    lines = campus.read("text_lines")
    terms = campus.dictionary()
    for agg_df in (build_postings(lines, terms), count_bigrams(lines, "line", terms)):
        assert executed_plan(agg_df).count("Exchange hashpartitioning") == 2


def test_top_words_are_limited_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(words.top_words_per_channel(spark, small_dir)),
    )


def test_ensure_parallelism_repartitions_only_small_input(spark):
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_checkpoint_size_includes_nested_values(spark):
    nested = frame(
        spark, [([("x" * 1000,), None],), (None,)], "items ARRAY<STRUCT<text: STRING>>"
    )
    checkpoint = checkpoint_sized(nested, filled=F.count("items"))
    assert (checkpoint.rows, checkpoint.figures) == (2, {"filled": 1})
    assert 1000 < checkpoint.size_bytes < 1100


def test_size_estimate_stays_bounded_across_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(12):
        df = checkpoint_sized(df.join(df, "id")).frame
    assert estimated_bytes(df) < 10**400 and df.count() == 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_data_plans, how):
    facts = frame(
        spark,
        list(enumerate(["hot"] * 40 + ["unknown"] * 9 + ["cold", None])),
        "n INT, key STRING",
    )
    lookup = frame(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key STRING, found INT"
    )
    assert rows(lookup_join(facts, checkpoint_sized(lookup), ["key"], how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_hot_key_is_salted_evenly(spark):
    facts = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    with overriding(spark, {ROWS_PER_TASK_SETTING: "5000"}):
        hot_keys = HotKeys(facts, ["key"])
    assert (
        hot_keys.scatter(facts)
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )
    assert hot_keys.replicate(facts.select("key").distinct()).count() < 200_030


def test_keys_within_average_partition_size_are_not_hot(spark):
    uniform_df = spark.range(300_000).withColumn("key", F.col("id") % 30)
    with overriding(spark, {ROWS_PER_TASK_SETTING: "5000"}):
        assert not HotKeys(uniform_df, ["key"])


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = ROWS_PER_TASK_SETTING
    with pytest.raises(KeyError), using_defaults(
        spark, {user_key: "3", unset_key: "5"}
    ):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
        raise KeyError
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_checkpoint_survives_shuffle_loss_without_recomputation(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    checkpoint = checkpoint_sized(
        spark.range(100).mapInArrow(count_rows, "id BIGINT").repartition(4)
    )
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        tracker.unregisterShuffle(int(shuffle_id))
    assert (
        checkpoint.frame.agg(F.sum("id")).first()[0] == 4950
        and row_counter.value == checkpoint.rows == 100
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_session(conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        ensure_checkpoint_dir(make_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_session({}))
