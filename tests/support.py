"""Helpers shared by the tests."""

from __future__ import annotations

import math
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellworks.functions.columns import TEXT_CELL_SCHEMA
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.index import cells_to_entries

# Synthetic student records.
STUDENT_CELLS = [
    ("s1", "information", "name", 100, "Ann"),
    ("s1", "information", "name", 200, "Anna"),
    ("s1", "information", "city", 100, "Oslo"),
    ("s2", "information", "name", 100, "李雷"),
    ("s2", "information", "city", 100, "Oslo"),
    ("s3", "information", "city", 100, "Lima"),
    ("s4", "score", "math", 100, "90"),
]


def frame(spark, records, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def cells(spark, records, schema=TEXT_CELL_SCHEMA):
    return frame(spark, records, schema)


def make_city_cells(spark, ts=1, **city_by_key):
    return cells(
        spark,
        [(key, "information", "city", ts, city) for key, city in city_by_key.items()],
    )


def entries(index):
    return dict(cells_to_entries(index.read()).drop("ts").collect())


def texts(spark, lines):
    return frame(spark, list(enumerate(lines)), "id BIGINT, text STRING")


def dictionary(spark, words=(), units=()):
    terms = [(word, "word") for word in words] + [(unit, "unit") for unit in units]
    return Dictionary(frame(spark, terms, "term STRING, kind STRING"))


def rows(df):
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_input_files(df):
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def lay_out(root, files):
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_scanned(spark):
    """Yield a list that is populated on exit with the row count of each Parquet scan."""
    store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def run_marker_query():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_execution_id = run_marker_query()
    yield row_counts
    for execution_id in range(start_execution_id, run_marker_query()):
        metrics = store.executionMetrics(execution_id).mkString(" ")
        metric_values = dict(re.findall(r"(\d+) -> ([\d,]+)", metrics))
        nodes = to_list(store.planGraph(execution_id).allNodes())
        for scan in (node for node in nodes if node.name().startswith("Scan parquet")):
            (rows_metric,) = (
                m
                for m in to_list(scan.metrics())
                if m.name() == "number of output rows"
            )
            row_counts.append(
                int(
                    metric_values.get(str(rows_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )
            )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        store.lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    stage_metrics.extend(stage for stage in stages if stage.numCompleteTasks())


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that column names and rows match DuckDB's, ignoring row order and float rounding."""

    def sorted_rows(table):
        records = (tuple(row.values()) for row in table.to_pylist())
        return sorted(
            records, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, abs_tol=1e-12) if both_floats else left == right
        )

    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
