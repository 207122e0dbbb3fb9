"""Queries over file listings and text datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.jobs.reassembly import reassemble_files
from cellworks.operators.tree import resolve_paths, compute_folder_totals
from cellworks.queries.campus import CampusContext
from cellworks.sources import text

_REACHABLE_CTE = """
    WITH RECURSIVE reachable AS (
        SELECT *, '/' || entry_name AS file_path, []::BIGINT[] AS ancestors
        FROM fs_entries WHERE parent_id IS NULL
        UNION ALL
        SELECT e.*, r.file_path || '/' || e.entry_name, list_append(r.ancestors, r.entry_id)
        FROM reachable AS r JOIN fs_entries AS e ON e.parent_id = r.entry_id AND r.is_directory)"""


def list_tree_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the full path of every file reachable from a root entry."""
    return resolve_paths(CampusContext(spark, data_dir).read("fs_entries"))


LIST_TREE_RECURSIVE_SQL = f"""{_REACHABLE_CTE}
    SELECT entry_id, file_path, len(ancestors) + 1 AS depth, size_bytes
    FROM reachable WHERE NOT is_directory"""


def folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recursive file count, folder count and total bytes of each reachable folder."""
    return compute_folder_totals(CampusContext(spark, data_dir).read("fs_entries"))


FOLDER_TOTALS_SQL = f"""{_REACHABLE_CTE}
    SELECT entry_id, count(*) FILTER (NOT is_directory) AS file_count,
           count(*) FILTER (is_directory) AS folder_count,
           coalesce(sum(size_bytes) FILTER (NOT is_directory), 0)::BIGINT AS total_bytes
    FROM (SELECT entry_id FROM reachable WHERE is_directory)
    LEFT JOIN (SELECT unnest(ancestors) AS entry_id, is_directory, size_bytes FROM reachable)
              USING (entry_id)
    GROUP BY entry_id"""


def write_lines_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text dataset, verify that a second write is skipped, and count each stored line."""
    campus = CampusContext(spark, data_dir)
    path = campus.new_path("lines")
    write_results = [
        text.write_lines_if_absent(
            campus.read(table).dropna(subset=column), column, path
        )
        for table, column in (("text_lines", "line"), ("searches", "phrase"))
    ]
    if write_results != [True, False]:
        raise RuntimeError(
            f"Only the first write to {path} should have happened: {write_results}"
        )
    return (
        text.read_written_lines(spark, path)
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )


WRITE_LINES_IF_ABSENT_SQL = r"""
    SELECT line, count(*) AS copies
    FROM (SELECT unnest(string_split_regex(line || chr(10), '\r\n|\r|\n')[:-2]) AS line
          FROM text_lines)
    GROUP BY line"""


def reassemble_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble files from their lines and return each file's size and SHA-256 checksum."""
    campus = CampusContext(spark, data_dir)
    return reassemble_files(campus.read("text_lines"), campus.new_path("files")).drop(
        "written"
    )


REASSEMBLE_TEXT_FILES_SQL = """
    SELECT file_id, strlen(content) AS size_bytes, upper(sha256(content)) AS sha256_hex
    FROM (SELECT file_id,
                 coalesce(string_agg(line || chr(10), '' ORDER BY byte_offset), '') AS content
          FROM (SELECT DISTINCT * FROM text_lines) GROUP BY file_id)"""
