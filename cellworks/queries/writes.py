"""Queries that copy, load and update the wide-column tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.jobs import tables
from cellworks.jobs.outcome import run_job
from cellworks.operators.profile import compare_tables
from cellworks.operators.puts import refused_puts
from cellworks.operators.versions import merge_cells
from cellworks.queries import shared_sql as sql
from cellworks.queries.campus import (
    CITY,
    JANUARY_1,
    JULY_1,
    MARCH_1,
    NAME,
    STUDENT_FAMILIES,
    CampusContext,
)
from cellworks.sources.datasets import Dataset
from cellworks.sources.tables import CellTable
from cellworks.sources.text import read_written_lines

RECORD_FAMILIES = {"information": 3, "score": 1}
ROSTER_FIELDS = {
    "full_name": NAME,
    "city": CITY,
    "birth": "information:birth",
    "remark": "information:remark",
    "visits": "activity:visits",
}


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest version of every student cell into the existing cstudent table."""
    campus = CampusContext(spark, data_dir)
    target = campus.writable_copy("cstudent")
    tables.copy_newest(campus.table("student"), target)
    return target.read()


COPY_TABLE_SQL = f"SELECT * FROM {sql.upserted('cstudent', sql.newest('student'))}"


def copy_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cstudent with the versions written from March through June."""
    campus = CampusContext(spark, data_dir)
    target = campus.writable_copy("cstudent")
    tables.copy_versions(campus.table("student"), target, start=MARCH_1, end=JULY_1)
    return target.read()


COPY_TIME_RANGE_SQL = "SELECT * FROM " + sql.upserted(
    "cstudent", f"(SELECT * FROM student WHERE ts >= {MARCH_1} AND ts < {JULY_1})"
)


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of merging all student cell versions into cstudent, without writing."""
    campus = CampusContext(spark, data_dir)
    return merge_cells(campus.read("cstudent"), campus.read("student"))


MERGE_TABLES_SQL = f"SELECT * FROM {sql.upserted('cstudent', 'student')}"


def copy_binary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the card table, preserving its binary keys and values byte for byte."""
    campus = CampusContext(spark, data_dir)
    target = campus.new_table("card_copy")
    tables.copy_newest(campus.table("card_cells"), target)
    return target.read().select(
        F.hex("row_key").alias("row_key_hex"),
        "family",
        "qualifier",
        "ts",
        F.hex("value").alias("value_hex"),
    )


COPY_BINARY_TABLE_SQL = f"""
    SELECT hex(row_key) AS row_key_hex, family, qualifier, ts, hex(value) AS value_hex
    FROM {sql.newest("card_cells")}"""


def verify_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells whose latest version differs between student and cstudent."""
    campus = CampusContext(spark, data_dir)
    return compare_tables(campus.read("student"), campus.read("cstudent"))


VERIFY_COPY_SQL = f"""
    SELECT row_key, family, qualifier,
           CASE WHEN t.ts IS NULL THEN 'only_source' WHEN s.ts IS NULL THEN 'only_target'
                WHEN t.ts < s.ts THEN 'target_older' WHEN t.ts > s.ts THEN 'target_newer'
                WHEN t.value <> s.value THEN 'value_differs' END AS status,
           s.ts AS source_ts, s.value AS source_value, t.ts AS target_ts, t.value AS target_value
    FROM {sql.newest("student")} AS s
    FULL JOIN {sql.newest("cstudent")} AS t USING (row_key, family, qualifier)
    WHERE status IS NOT NULL"""


def approx_row_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored row key filter to find students that are definitely absent from cstudent."""
    campus = CampusContext(spark, data_dir)
    filter_dataset = Dataset(spark, campus.new_path("cstudent_keys"))
    tables.store_key_filter(campus.table("cstudent"), filter_dataset)
    return tables.load_key_filter(filter_dataset).probe(
        campus.read("student"), "row_key"
    )


def retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw student cells into a stored table that retains three versions per cell."""
    return (
        CampusContext(spark, data_dir).writable_copy("student", max_versions=3).read()
    )


RETAIN_VERSIONS_SQL = f"SELECT * FROM {sql.newest('student', 3)}"


def enforce_table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a records table that declares two column families and rejects the activity family.

    Redeclaring the table or copying in data with an undeclared family leaves it unchanged.
    """
    campus = CampusContext(spark, data_dir)
    path = campus.new_path("records")
    family = F.col("family")
    for families in (RECORD_FAMILIES, {"activity": 1}):
        CellTable(spark, path, families=families).create_if_absent()
    records = CellTable(spark, path)
    records.upsert(campus.read("cstudent").where(family.isin(*RECORD_FAMILIES)))
    records.upsert(campus.read("student").where(family == "score"))
    result = run_job(tables.copy_newest, campus.table("student"), records)
    if result.error and "Undeclared family" not in str(result.error):
        raise result.error
    return records.read()


_RECORD_WRITES = f"""(
    SELECT *, 1 AS write_no FROM cstudent
    UNION ALL SELECT *, 2 FROM student WHERE family = 'score'
    UNION ALL SELECT *, 3 FROM {sql.newest("student")}
              WHERE NOT EXISTS (FROM student WHERE family NOT IN {tuple(RECORD_FAMILIES)}))"""

ENFORCE_TABLE_FAMILIES_SQL = " UNION ALL ".join(
    f"SELECT * FROM {sql.newest(_RECORD_WRITES, max_versions, 'write_no DESC,')} WHERE family = '{family}'"
    for family, max_versions in RECORD_FAMILIES.items()
)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a snapshot of the student table as of the end of 2024."""
    campus = CampusContext(spark, data_dir)
    snapshot = campus.new_table("student_2024")
    tables.restore_as_of(campus.table("student"), snapshot, JANUARY_1)
    return snapshot.read()


SNAPSHOT_AS_OF_SQL = "SELECT * FROM " + sql.newest(
    f"(SELECT * FROM student WHERE ts < {JANUARY_1})"
)


def sample_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 10% sample of student rows, with all their cells, for trial runs."""
    campus = CampusContext(spark, data_dir)
    return tables.write_sample(
        campus.table("student"), campus.new_path("sample"), 0.1
    ).read()


def load_rows_as_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster records into a wide-column table, one cell per non-null field."""
    campus = CampusContext(spark, data_dir)
    target = campus.new_table("roster")
    tables.load_records(
        campus.read("roster"),
        target,
        "student_key",
        ROSTER_FIELDS,
        "updated_at",
        JULY_1,
    )
    return target.read()


LOAD_ROWS_AS_CELLS_SQL = "SELECT * FROM " + sql.newest(
    f"""(
    SELECT * FROM (
        SELECT student_key AS row_key,
               unnest(['information', 'information', 'information', 'information',
                       'activity']) AS family,
               unnest(['name', 'city', 'birth', 'remark', 'visits']) AS qualifier,
               coalesce(floor(epoch_us(updated_at) / 1000)::BIGINT, {JULY_1}) AS ts,
               unnest([full_name, city, birth::VARCHAR, remark, visits::VARCHAR]) AS value
        FROM roster WHERE student_key <> '')
    WHERE value IS NOT NULL)""",
    versions=3,
)


def upsert_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending puts into the student table, quarantining invalid ones."""
    campus = CampusContext(spark, data_dir)
    table = campus.writable_copy("student")
    quarantine = Dataset(spark, campus.new_path("refused_puts"))
    tables.apply_puts(campus.read("student_puts"), table, quarantine, STUDENT_FAMILIES)
    return table.read()


UPSERT_PUTS_SQL = f"SELECT * FROM {sql.after_puts('student', 3)}"


def rejected_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending puts that the student table would reject, with the reason for each."""
    rejected = refused_puts(
        CampusContext(spark, data_dir).read("student_puts"), STUDENT_FAMILIES
    )
    return rejected.select("put_id", "row_key", "reason", "cell_count")


REJECTED_PUTS_SQL = f"SELECT * FROM {sql.REJECTIONS}"


def export_table_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all cell versions of the card table as text and verify that the dump round-trips."""
    campus = CampusContext(spark, data_dir)
    path = campus.new_path("card_dump")
    tables.export_and_verify(campus.table("card_cells"), path)
    return read_written_lines(spark, path).select("line")


def _escaped_sql(field: str) -> str:
    return rf"""array_to_string(
        [CASE WHEN b BETWEEN '20' AND '7E' AND b <> '5C' THEN decode(unhex(b)) ELSE '\x' || b END
         FOR b IN regexp_extract_all(hex({field}), '..')], '')"""


EXPORT_TABLE_AS_TEXT_SQL = f"""
    SELECT DISTINCT concat({_escaped_sql("row_key")}, chr(9), {_escaped_sql("family")}, chr(9),
                           {_escaped_sql("qualifier")}, chr(9), ts, chr(9),
                           {_escaped_sql("value")}) AS line
    FROM card_cells"""
