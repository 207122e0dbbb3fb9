"""The campus dataset: a directory with a text corpus, file listings and wide-column tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import BINARY_CELL_SCHEMA, TEXT_CELL_SCHEMA
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.lines import distinct_lines
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.operators.versions import DEFAULT_MAX_VERSIONS
from cellworks.plans.scratch import new_scratch_path
from cellworks.plans.sizing import ensure_parallelism
from cellworks.sources.tables import CellTable

SCHEMAS = {
    "text_lines": (
        "file_id BIGINT, byte_offset BIGINT, line STRING, channel STRING, written_at TIMESTAMP"
    ),
    "text_files": "file_path STRING, modified_at TIMESTAMP, raw_bytes BINARY",
    "documents": "doc_id BIGINT, text STRING",
    "lexicon": "term STRING, kind STRING, origin STRING",
    "searches": "search_id BIGINT, phrase STRING",
    "fs_entries": (
        "entry_id BIGINT, parent_id BIGINT, entry_name STRING, is_directory BOOLEAN, "
        "size_bytes BIGINT"
    ),
    "student": TEXT_CELL_SCHEMA,
    "cstudent": TEXT_CELL_SCHEMA,
    "card_cells": BINARY_CELL_SCHEMA,
    "student_puts": PUT_SCHEMA,
    "roster": (
        "student_key STRING, updated_at TIMESTAMP, full_name STRING, city STRING, birth DATE, "
        "visits INT, remark STRING"
    ),
    "read_requests": (
        "request_id BIGINT, kind STRING, row_key STRING, stop_key STRING, city STRING, "
        "full_name STRING"
    ),
}

STUDENT_FAMILIES = ("information", "score", "activity")
NAME = "information:name"
CITY = "information:city"
MAJOR = "information:major"
EMAIL = "information:email"
PHONE = "information:phone"

# Midnight UTC on these dates in 2025, in epoch milliseconds. Queries run as of JULY_1.
JANUARY_1 = 1_735_689_600_000
MARCH_1 = 1_740_787_200_000
MAY_1 = 1_746_057_600_000
JUNE_1 = 1_748_736_000_000
JULY_1 = 1_751_328_000_000


def written_before(moment: int) -> Column:
    """Match lines written before ``moment`` (epoch milliseconds). Supports predicate pushdown."""
    return F.col("written_at") < F.timestamp_millis(F.lit(moment))


def not_written_before(moment: int) -> Column:
    """Match lines written at or after ``moment``, or with a null timestamp."""
    return ~written_before(moment) | F.col("written_at").isNull()


class CampusContext:
    """Per-query access to the dataset, with a private output directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir

    @cached_property
    def workspace(self) -> str:
        return new_scratch_path(self.spark, "query")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._file(name))

    def delivered_lines(self) -> DataFrame:
        """Return all text lines, including duplicates, partitioned for parallel tokenization."""
        return ensure_parallelism(self.read("text_lines"))

    def distinct_lines(self) -> DataFrame:
        """Return the deduplicated text lines."""
        return distinct_lines(self.read("text_lines"))

    def dictionary(self, kind: str | None = None) -> Dictionary:
        lexicon = self.read("lexicon")
        return Dictionary.of_kind(lexicon, kind) if kind else Dictionary(lexicon)

    def requests(self, kind: str) -> DataFrame:
        return self.read("read_requests").where(F.col("kind") == kind)

    def table(self, name: str) -> CellTable:
        """Open one of the dataset's cell tables for reading."""
        return CellTable(self.spark, self._file(name), schema=SCHEMAS[name])

    def new_path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def new_table(
        self, name: str, max_versions: int = DEFAULT_MAX_VERSIONS
    ) -> CellTable:
        return CellTable(self.spark, self.new_path(name), max_versions)

    def writable_copy(
        self, name: str, max_versions: int = DEFAULT_MAX_VERSIONS
    ) -> CellTable:
        """Copy one of the dataset's cell tables into the workspace and return the copy."""
        table = self.new_table(name, max_versions)
        table.replace(self.read(name))
        return table

    def _file(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
