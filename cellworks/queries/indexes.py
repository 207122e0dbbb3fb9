"""Queries that build, audit and read secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import MalformedColumnError
from cellworks.jobs.index import archive_rows, audit_index, build_index, repair
from cellworks.operators import index
from cellworks.operators.sketches import estimate_split_keys
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import (
    CITY,
    EMAIL,
    JANUARY_1,
    JULY_1,
    MAJOR,
    MARCH_1,
    NAME,
    CampusContext,
)
from cellworks.sources.tables import CellTable

CITY_AND_NAME = f"{CITY},{NAME}"
VALID_COLUMN_LISTS = (
    MAJOR,
    f"{NAME},{CITY}",
    f"activity:city,{CITY},score:c101",
    "score:none",
)
INVALID_COLUMN_LISTS = ("name", "information:", "")

_OLD_CITY_INDEX = sql.index(CITY, f"(SELECT * FROM student WHERE ts < {JANUARY_1})")


def build_single_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the students by city."""
    campus = CampusContext(spark, data_dir)
    return build_index(
        campus.table("student"), CITY, campus.workspace, ts=JULY_1
    ).read()


BUILD_SINGLE_INDEX_SQL = sql.as_cells(
    "index_key", "source_key", JULY_1, sql.index(CITY)
)


def build_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the students by city and name, skipping rows that are missing either column."""
    return _index_complete_rows(CampusContext(spark, data_dir), CITY_AND_NAME).read()


BUILD_COMPOSITE_INDEX_SQL = sql.as_cells(
    "index_key", "source_key", JULY_1, sql.index(CITY_AND_NAME)
)


def build_binary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the cards by binary card reader ID."""
    campus = CampusContext(spark, data_dir)
    table = build_index(
        campus.table("card_cells"), "card:reader", campus.workspace, ts=JULY_1
    )
    return table.read().select(
        F.hex("row_key").alias("index_key_hex"), F.hex("value").alias("source_key_hex")
    )


BUILD_BINARY_INDEX_SQL = f"""
    SELECT hex(reader) || '5F' || hex(row_key) AS index_key_hex, max(hex(row_key)) AS source_key_hex
    FROM {sql.latest_value("card:reader", "reader", "card_cells")} GROUP BY 1"""


def rebuild_index_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city index as of January, then upsert July's entries. Stale entries remain."""
    campus = CampusContext(spark, data_dir)
    _index_january_cities(campus)
    index_table = build_index(
        campus.table("student"), CITY, campus.workspace, ts=JULY_1
    )
    return index.cells_to_entries(index_table.read())


REBUILD_INDEX_IN_PLACE_SQL = f"""
    SELECT index_key, coalesce(july.source_key, january.source_key) AS source_key,
           if(july.source_key IS NULL, {JANUARY_1}, {JULY_1}) AS ts
    FROM {_OLD_CITY_INDEX} AS january FULL JOIN {sql.index(CITY)} AS july USING (index_key)"""


def index_job_entry_point(
    spark: SparkSession,
    data_dir: str,
    column_lists: Sequence[str] = VALID_COLUMN_LISTS + INVALID_COLUMN_LISTS,
) -> DataFrame:
    """Run the index job for each column list and summarize each run, including rejected lists."""
    campus = CampusContext(spark, data_dir)

    def run_and_summarize(columns: str) -> DataFrame:
        try:
            index_table = _index_complete_rows(campus, columns)
        except MalformedColumnError:
            return spark.range(1, numPartitions=1).select(
                F.lit(columns).alias("column_list"), F.lit(False).alias("accepted")
            )
        return index_table.read().agg(
            F.lit(columns).alias("column_list"),
            F.lit(True).alias("accepted"),
            F.lit(index_table.name).alias("index_table"),
            F.count("*").alias("entries"),
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(run_and_summarize, column_lists),
    )


INDEX_JOB_ENTRY_POINT_SQL = " UNION ALL ".join(
    [
        *(f"""SELECT '{columns}' AS column_list, true AS accepted,
                       'student_' || translate('{columns}', ':,', '-_') || '_index' AS index_table,
                       count(*) AS entries, min(index_key) AS first_key, max(index_key) AS last_key
                FROM {sql.index(columns)}""" for columns in VALID_COLUMN_LISTS),
        *(
            f"SELECT '{columns}', false, NULL, NULL, NULL, NULL"
            for columns in INVALID_COLUMN_LISTS
        ),
    ]
)


def incomplete_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students whose missing columns would fail an index build on city, major and name."""
    return index.find_incomplete_rows(
        CampusContext(spark, data_dir).read("student"), [CITY, MAJOR, NAME]
    )


INCOMPLETE_INDEX_ROWS_SQL = """
    SELECT row_key,
           array_to_string(['information:' || q FOR q IN ['city', 'major', 'name']
                            IF NOT list_contains(held, q)], ',') AS missing_columns
    FROM (SELECT row_key, list(DISTINCT qualifier) AS held FROM student
          WHERE family = 'information' AND qualifier IN ('city', 'major', 'name') GROUP BY row_key)
    WHERE len(held) < 3"""


def index_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find student rows with colliding index keys and flag the row that the index retains."""
    cells = CampusContext(spark, data_dir).read("student")

    def find_collisions(columns: str) -> DataFrame:
        collisions = index.find_key_collisions(
            index.build_index_entries(cells, columns, on_missing="skip")
        )
        return collisions.select(F.lit(columns).alias("column_list"), "*")

    return find_collisions(CITY).unionByName(find_collisions(CITY_AND_NAME))


INDEX_KEY_COLLISIONS_SQL = " UNION ALL ".join(
    f"""(SELECT '{columns}' AS column_list, source_key, index_key,
                source_key = max(source_key) OVER (PARTITION BY index_key) AS kept
         FROM {sql.index_candidates(columns)} QUALIFY count(*) OVER (PARTITION BY index_key) > 1)"""
    for columns in (CITY, CITY_AND_NAME)
)


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stale January city index and return the minimal set of changes applied."""
    campus = CampusContext(spark, data_dir)
    student = campus.table("student")
    city_index = _index_january_cities(campus)
    changes = repair(student, CITY, city_index)
    if not audit_index(student, CITY, city_index).isEmpty():
        raise RuntimeError(
            f"{city_index.name} still differs from its source after the repair"
        )
    return changes


REPAIR_INDEX_SQL = f"""
    SELECT index_key,
           CASE WHEN july.source_key IS NULL THEN 'delete'
                WHEN january.source_key IS NULL THEN 'insert'
                ELSE 'update' END AS action,
           january.source_key AS old_source_key, july.source_key AS new_source_key
    FROM {_OLD_CITY_INDEX} AS january FULL JOIN {sql.index(CITY)} AS july USING (index_key)
    WHERE january.source_key IS DISTINCT FROM july.source_key"""


def index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up students in the city and name index, and fetch their email addresses."""
    campus = CampusContext(spark, data_dir)
    return index.lookup_by_index(
        index.cells_to_entries(_index_complete_rows(campus, CITY_AND_NAME).read()),
        campus.read("student"),
        campus.requests("lookup"),
        by={"city": CITY, "full_name": NAME},
        fetch={"email": EMAIL},
    )


INDEX_LOOKUP_SQL = f"""
    SELECT request_id, source_key, email
    FROM {sql.latest_value(CITY, "city")} JOIN {sql.latest_value(NAME, "full_name")} USING (row_key)
    LEFT JOIN {sql.latest_value(EMAIL, "email")} USING (row_key)
    JOIN {sql.index(CITY_AND_NAME)} ON source_key = row_key
    JOIN (SELECT request_id, city, full_name FROM read_requests WHERE kind = 'lookup')
         USING (city, full_name)"""


def index_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the city and name index entries that match each request's city prefix, in one batch."""
    campus = CampusContext(spark, data_dir)
    entries = index.cells_to_entries(_index_complete_rows(campus, CITY_AND_NAME).read())
    prefix_counts = index.count_by_leading_value(
        entries, campus.requests("prefix"), "city"
    )
    return prefix_counts.withColumnRenamed("key_count", "entries")


INDEX_PREFIX_COUNTS_SQL = f"""
    SELECT request_id, count(index_key) AS entries, min(index_key) AS first_key,
           max(index_key) AS last_key
    FROM (SELECT * FROM read_requests WHERE kind = 'prefix')
    LEFT JOIN {sql.index(CITY_AND_NAME)} ON starts_with(index_key, city || '_')
    GROUP BY request_id"""


def archive_inactive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive student rows with no writes since March 1 and remove them from the city index."""
    campus = CampusContext(spark, data_dir)
    source = campus.writable_copy("student")
    archive = campus.new_table("archive")
    city_index = build_index(source, CITY, ts=JULY_1)
    archive_rows(source, archive, MARCH_1, {CITY: city_index}, ts=JULY_1)
    tables = {"source": source, "archive": archive, "index": city_index}
    dfs = (
        tables[name].read().select(F.lit(name).alias("table_name"), "*")
        for name in tables
    )
    return reduce(DataFrame.unionByName, dfs)


_ACTIVE = f"(SELECT row_key FROM student WHERE ts >= {MARCH_1})"
_ACTIVE_INDEX = sql.index(CITY, f"(SELECT * FROM student WHERE row_key IN {_ACTIVE})")

ARCHIVE_INACTIVE_ROWS_SQL = f"""
    SELECT if(row_key IN {_ACTIVE}, 'source', 'archive') AS table_name, *
    FROM {sql.newest("student", 3)}
    UNION ALL
    SELECT 'index', * FROM ({sql.as_cells("index_key", "source_key", JULY_1, _ACTIVE_INDEX)})"""


def approx_index_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split keys that divide the city index into 16 balanced ranges despite data skew."""
    entries = index.build_index_entries(
        CampusContext(spark, data_dir).read("student"), CITY
    )
    return estimate_split_keys(entries, "index_key", ranges=16)


def _index_complete_rows(campus: CampusContext, columns: str) -> CellTable:
    return build_index(
        campus.table("student"), columns, campus.workspace, "skip", ts=JULY_1
    )


def _index_january_cities(campus: CampusContext) -> CellTable:
    return build_index(
        campus.table("student"), CITY, campus.workspace, ts=JANUARY_1, as_of=JANUARY_1
    )
