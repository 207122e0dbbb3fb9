"""A printable text dump format from which any table can be restored byte for byte.

Each cell is one tab-separated ASCII line: row key, family, qualifier, timestamp and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import CELL_FIELDS
from cellworks.functions.values import escape_bytes, required, unescape_bytes
from cellworks.sources.text import read_written_lines, write_lines

_FIELD_PATTERN = r"(?:[ -\[\]-~]++|\\x[0-9A-F]{2})*+"
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}\t{_FIELD_PATTERN}\t{_FIELD_PATTERN}\t-?[0-9]++\t{_FIELD_PATTERN}\z"


def write_dump(cells: DataFrame, path: str) -> None:
    """Write every distinct cell, including old versions; fail if the path exists."""
    fields = (
        F.col(name).cast("string") if name == "ts" else escape_bytes(F.col(name))
        for name in CELL_FIELDS
    )
    lines = (
        cells.select(*CELL_FIELDS)
        .distinct()
        .select(F.concat_ws("\t", *fields).alias("line"))
    )
    write_lines(lines, "line", path)


def read_dump(spark: SparkSession, path: str, binary: bool = True) -> DataFrame:
    """Read a dump as cells with binary or string keys and values. Malformed lines fail the job."""
    line = F.col("line")
    validated_line = required(
        F.when(line.rlike(_LINE_PATTERN), line),
        F.concat(F.lit("Damaged dump: "), "file_path"),
    )
    fields = F.col("fields")
    data_type = "binary" if binary else "string"
    return (
        read_written_lines(spark, path)
        .select(F.split(validated_line, "\t").alias("fields"))
        .select(
            unescape_bytes(fields[0]).cast(data_type).alias("row_key"),
            unescape_bytes(fields[1]).cast("string").alias("family"),
            unescape_bytes(fields[2]).cast("string").alias("qualifier"),
            fields[3].cast("long").alias("ts"),
            unescape_bytes(fields[4]).cast(data_type).alias("value"),
        )
    )
