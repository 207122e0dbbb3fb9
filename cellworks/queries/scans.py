"""Queries that scan and profile the wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import ColumnName
from cellworks.functions.values import parse_integer
from cellworks.operators import counts, profile, reads, rows, sketches, versions
from cellworks.operators.history import build_value_history
from cellworks.operators.links import group_linked_rows
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import CITY, EMAIL, MAJOR, NAME, PHONE, CampusContext

PLACEHOLDER_PHONE = "000-0000-0000"

_WIDE_FIELDS = {
    "name": NAME,
    "city": CITY,
    "major": MAJOR,
    "email": EMAIL,
    "last_city": "activity:city",
    "score_c101": "score:c101",
}
_ROW_KEYS = "(SELECT DISTINCT row_key FROM student)"
_VERSIONS = "(SELECT row_key, family, qualifier, ts, max(value) AS value FROM student GROUP BY ALL)"
_CONTACTS = f"""(
    SELECT * FROM {sql.newest("student")}
    WHERE family = 'information' AND qualifier IN ('email', 'phone'))"""


def _read_student_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return CampusContext(spark, data_dir).table("student").read()


def read_student_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every student's name, or null if it is missing."""
    return rows.read_column(
        _read_student_cells(spark, data_dir), NAME
    ).withColumnRenamed("value", "name")


READ_STUDENT_NAMES_SQL = f"""
    SELECT row_key, name, 'row = ' || row_key || chr(9) || coalesce(name, 'null') AS line
    FROM {_ROW_KEYS} LEFT JOIN {sql.latest_value(NAME, "name")} USING (row_key)"""


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each cell in the student table."""
    return versions.latest_cells(_read_student_cells(spark, data_dir))


LATEST_CELLS_SQL = f"SELECT * FROM {sql.newest('student')}"


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cells of three columns, omitting rows that have none of them."""
    selected = rows.select_columns(
        _read_student_cells(spark, data_dir), [NAME, EMAIL, "activity:city"]
    )
    return versions.latest_cells(selected)


SELECT_COLUMNS_SQL = f"""
    SELECT * FROM {sql.newest("student")}
    WHERE (family, qualifier)
          IN (('information', 'name'), ('information', 'email'), ('activity', 'city'))"""


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the sparse cells into a wide table with six nullable columns."""
    return rows.to_rows(_read_student_cells(spark, data_dir), _WIDE_FIELDS)


CELLS_TO_ROWS_SQL = f"SELECT * FROM {_ROW_KEYS}" + "".join(
    f" LEFT JOIN {sql.latest_value(column, name)} USING (row_key)"
    for name, column in _WIDE_FIELDS.items()
)


def cells_to_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per row key, with its latest cells nested in an array."""
    return rows.to_nested_rows(_read_student_cells(spark, data_dir))


CELLS_TO_NESTED_ROWS_SQL = f"""
    SELECT row_key, count(*) AS column_count,
           list(struct_pack(family, qualifier, ts, value) ORDER BY family, qualifier) AS cells
    FROM {sql.newest("student")} GROUP BY row_key"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the students' visit counts from strings and sum them by home city."""
    students = rows.to_rows_with_any_column(
        _read_student_cells(spark, data_dir),
        {"city": CITY, "visits": "activity:visits"},
    )
    visitors = students.where(F.col("visits").isNotNull())
    parsed_visits = visitors.withColumn(
        "weight", parse_integer(F.col("visits"), max_digits=12)
    )
    return counts.sum_by_key(parsed_visits, "city", "weight")


SUM_BY_KEY_SQL = f"""
    SELECT city, coalesce(sum(weight), 0)::BIGINT AS total, count(weight) AS summed_rows,
           count(*) - count(weight) AS unreadable_rows
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(visits, '-?[0-9]{{1,12}}')
                      THEN visits::BIGINT END AS weight
          FROM {sql.latest_value("activity:visits", "visits")})
    LEFT JOIN {sql.latest_value(CITY, "city")} USING (row_key) GROUP BY city"""


def decode_binary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the cards' binary values as text and as numbers, flagging invalid UTF-8."""
    cards = (
        CampusContext(spark, data_dir)
        .read("card_cells")
        .where(F.col("family") == "card")
    )
    return rows.decode_values(versions.latest_cells(cards)).select(
        F.hex("row_key").alias("row_key_hex"),
        "qualifier",
        "is_utf8",
        "value_text",
        "value_number",
    )


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's value history as validity intervals (SCD Type 2)."""
    return build_value_history(_read_student_cells(spark, data_dir))


CELL_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, value IS DISTINCT FROM lag(value) OVER by_ts AS opens,
               row_number() OVER by_ts AS no,
               count(*) OVER (PARTITION BY row_key, family, qualifier) AS total
        FROM {_VERSIONS} WINDOW by_ts AS (PARTITION BY row_key, family, qualifier ORDER BY ts))
    SELECT row_key, family, qualifier, ts AS valid_from, lead(ts) OVER by_start AS valid_to, value,
           coalesce(lead(no) OVER by_start, total + 1) - no AS versions
    FROM marked WHERE opens
    WINDOW by_start AS (PARTITION BY row_key, family, qualifier ORDER BY ts)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the table's columns and profile their fill rate, version count and value size."""
    return profile.profile_columns(_read_student_cells(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
    SELECT family, qualifier, count(DISTINCT row_key) AS row_count,
           count(DISTINCT row_key) / (SELECT count(*) FROM {_ROW_KEYS}) AS fill_rate,
           count(*) AS version_count, count(*) FILTER (value = '') AS empty_count,
           max(strlen(value)) AS max_value_bytes, min(ts) AS min_ts, max(ts) AS max_ts
    FROM {_VERSIONS} GROUP BY family, qualifier"""


def largest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest rows by byte size. Large rows slow down scans and copies."""
    return profile.rank_rows_by_size(_read_student_cells(spark, data_dir), 100)


LARGEST_ROWS_SQL = """
    SELECT row_key, row_number() OVER (ORDER BY total_bytes DESC, row_key) AS size_rank,
           cell_count, column_count, total_bytes
    FROM (SELECT row_key, count(*) AS cell_count,
                 count(DISTINCT (family, qualifier)) AS column_count,
                 sum(strlen(row_key || family || qualifier || value) + 8)::BIGINT AS total_bytes
          FROM student GROUP BY row_key)
    QUALIFY size_rank <= 100"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help choose which columns to index."""
    return sketches.estimate_cardinality(_read_student_cells(spark, data_dir))


def batch_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the latest cells for a batch of row keys in one job."""
    campus = CampusContext(spark, data_dir)
    matched_cells = reads.get_rows(campus.read("student"), campus.requests("get"))
    return matched_cells.select("request_id", "family", "qualifier", "ts", "value")


BATCH_GET_SQL = f"""
    SELECT request_id, family, qualifier, ts, value
    FROM read_requests JOIN {sql.newest("student")} USING (row_key) WHERE kind = 'get'"""


def range_scan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the first and last key for each requested row key range."""
    campus = CampusContext(spark, data_dir)
    keys = campus.read("student").select(F.col("row_key").alias("key")).distinct()
    ranges = campus.requests("scan").withColumnsRenamed(
        {"row_key": "start", "stop_key": "stop"}
    )
    return reads.count_in_ranges(keys, ranges).withColumnRenamed(
        "key_count", "row_count"
    )


RANGE_SCAN_COUNTS_SQL = f"""
    SELECT request_id, count(k.row_key) AS row_count, min(k.row_key) AS first_key,
           max(k.row_key) AS last_key
    FROM (SELECT * FROM read_requests WHERE kind = 'scan') AS r
    LEFT JOIN {_ROW_KEYS} AS k
      ON k.row_key >= coalesce(r.row_key, '')
     AND (coalesce(stop_key, '') = '' OR k.row_key < stop_key)
    GROUP BY request_id"""


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the email addresses and phone numbers shared by multiple students."""
    return profile.find_duplicate_values(
        _read_student_cells(spark, data_dir), [EMAIL, PHONE]
    ).drop("family")


DUPLICATE_VALUES_SQL = f"""
    SELECT qualifier, value, count(*) AS row_count,
           min(row_key) AS first_key, max(row_key) AS last_key
    FROM {_CONTACTS} GROUP BY qualifier, value HAVING row_count > 1"""


def linked_student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registrations as connected components of rows sharing an email or phone."""
    cells = _read_student_cells(spark, data_dir)
    contacts = versions.latest_cells(rows.select_columns(cells, [EMAIL, PHONE]))
    is_placeholder = ColumnName.parse(PHONE).matches() & (
        F.col("value") == PLACEHOLDER_PHONE
    )
    return group_linked_rows(
        cells, contacts.where((F.col("value") != "") & ~is_placeholder)
    )


LINKED_STUDENT_ROWS_SQL = f"""
    WITH RECURSIVE spokes AS (
        SELECT row_key, min(row_key) OVER (PARTITION BY qualifier, value) AS hub FROM {_CONTACTS}
        WHERE value <> '' AND (qualifier, value) <> ('phone', '{PLACEHOLDER_PHONE}')),
    links(one, other) AS MATERIALIZED (SELECT * FROM spokes UNION SELECT hub, row_key FROM spokes),
    reached(origin, row_key) AS (
        SELECT row_key, row_key FROM {_ROW_KEYS}
        UNION SELECT origin, other FROM reached JOIN links ON one = row_key WHERE other > origin)
    SELECT row_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY row_key"""
