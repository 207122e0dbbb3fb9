"""Readers and writers for line-delimited text datasets."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.values import decode_utf8, required
from cellworks.plans.settings import using_defaults
from cellworks.plans.sizing import checkpoint_sized, shuffle_partitions
from cellworks.sources.files import list_files
from cellworks.sources.filesystem import Location
from cellworks.sources.raw_lines import read_raw_lines

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LISTING_TASKS_PER_CORE = 4
FILES_PER_JOURNAL_PART = 100_000

# By default, the file stream source ignores files over a week older than the newest it has seen.
ANY_FILE_AGE = "100000d"

# On the local filesystem, Hadoop's checksum file lookup fails for names containing a colon.
_TREE_OPTIONS = {
    "recursiveFileLookup": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Spark's reader decompresses files with these extensions and skips apparent in-progress uploads.
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)
_IN_PROGRESS_UPLOAD_PATTERN = r"\._COPYING_(/|\z)"
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]"
_JOURNAL_SCHEMA = "file_path STRING, size_bytes BIGINT"

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing at a few tasks per core instead of one per path."""
    num_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def read_lines(spark: SparkSession, path: str, decompress: bool = False) -> DataFrame:
    """Read a file, or a directory recursively, into one ``(file_path, line)`` row per line.

    Lines end at LF, CRLF or CR. A leading byte order mark is stripped and malformed UTF-8 is
    repaired. Only paths with a segment starting with ``_`` or ``.`` are skipped. Extensions such
    as ``.gz`` have no effect unless ``decompress`` is set. ``file_path`` is relative to the
    directory. Large files are split across tasks. A nonexistent path is tried as a glob pattern.

    Raises:
        FileNotFoundError: the path does not exist and matches nothing as a glob.
    """
    location = Location(spark, path)
    roots = location.matches()
    if not roots:
        raise FileNotFoundError(f"{location} does not exist")
    with using_defaults(spark, listing_settings(spark)):
        text_df = spark.read.options(**_TREE_OPTIONS).text(
            [*map(_bypass_stream_metadata, roots)]
        )
    line_dfs = [_to_lines(text_df.where(_is_spark_readable(decompress)), location)]
    for root in roots:
        skipped_files = _list_skipped_files(root, decompress)
        if not skipped_files.isEmpty():
            line_dfs.append(
                read_raw_lines(skipped_files, root.parent if root.is_file() else root)
            )
    return reduce(DataFrame.unionByName, line_dfs)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but for ``write_lines`` output. The path is never treated as a glob."""
    root = Location(spark, path)
    return _to_lines(spark.read.options(**_TREE_OPTIONS).text(root.literal), root)


class WatchedTree:
    """A streaming source of lines from files added to a directory, regardless of file age.

    Files must be complete when they appear. Executors list the directory tree and record new
    files in a journal under ``progress_path``, which the stream reads. Spark's built-in file
    source would instead collect every file name on the driver on each trigger.

    Only the built-in source can decompress files, however. With ``decompress``, or when resuming
    from a checkpoint that used that source, it handles files with regular names and the journal
    tracks only the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        progress_path: str,
        decompress: bool = False,
    ):
        checkpoint_dir = Location(spark, progress_path)
        self._root = Location(spark, path)
        self._has_file_stream = (
            decompress or (checkpoint_dir / "special-files").exists()
        )
        self._journal = checkpoint_dir / (
            "special-files" if self._has_file_stream else "files"
        )
        self._decompress = decompress
        self._files_per_batch: int | None = None

    def lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream lines like ``read_lines``. Keep ``listing_settings`` applied while it runs."""
        self._files_per_batch = files_per_batch
        self.refresh()
        spark = self._root.spark
        journal_reader = spark.readStream.option("maxFileAge", ANY_FILE_AGE)
        text_reader = spark.readStream.options(maxFileAge=ANY_FILE_AGE, **_TREE_OPTIONS)
        if files_per_batch:
            journal_reader = journal_reader.option("maxFilesPerTrigger", 1)
            text_reader = text_reader.option("maxFilesPerTrigger", files_per_batch)
        lines = read_raw_lines(
            journal_reader.load(self._journal.literal, "parquet", _JOURNAL_SCHEMA),
            self._root,
        )
        if not self._has_file_stream:
            return lines
        text_df = text_reader.text(_bypass_stream_metadata(self._root)).where(
            _is_spark_readable(self._decompress)
        )
        return _to_lines(text_df, self._root).unionByName(lines)

    def refresh(self) -> None:
        """Append new files to the journal. Call this to poll for files while a stream is running.

        Each journal part lists at most one micro-batch's worth of files.
        """
        if self._has_file_stream:
            new_files = _list_skipped_files(self._root, self._decompress)
        else:
            new_files = _list_visible_files(self._root)
        if self._journal.exists():
            seen_files = self._root.spark.read.schema(_JOURNAL_SCHEMA).parquet(
                self._journal.literal
            )
            new_files = new_files.join(
                seen_files.hint("merge"), "file_path", "left_anti"
            )
        entries = checkpoint_sized(new_files)
        if entries.rows or not self._journal.exists():
            files_per_part = self._files_per_batch or FILES_PER_JOURNAL_PART
            num_partitions = min(
                math.ceil(entries.rows / files_per_part),
                shuffle_partitions(self._root.spark),
            )
            writer = entries.frame.repartition(num_partitions or 1).write.mode("append")
            writer.option("maxRecordsPerFile", files_per_part).parquet(
                str(self._journal)
            )


def escape_leading_bom(line: Column, is_first_line: Column) -> Column:
    """Double a leading BOM on a file's first line, since readers strip the first one."""
    needs_escape = is_first_line & line.startswith(BYTE_ORDER_MARK)
    return F.concat(F.when(needs_escape, BYTE_ORDER_MARK).otherwise(""), line)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write a column to a directory of UTF-8 text files, preserving row order.

    The directory only becomes visible once it is complete. A null line fails the write.

    Raises:
        FileExistsError: the path already exists. Its contents are left unchanged.
    """
    line = required(F.col(column), "Cannot write a null line")
    is_first_line = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    with Location(df.sparkSession, path).creating() as staging_dir:
        df.select(escape_leading_bom(line, is_first_line)).write.text(str(staging_dir))


def write_lines_if_absent(df: DataFrame, column: str, path: str) -> bool:
    """Like ``write_lines``, but skip an existing path. Return whether the lines were written."""
    try:
        write_lines(df, column, path)
    except FileExistsError:
        return False
    return True


def write_key_values(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write unquoted ``key<TAB>value`` lines, sorted by key across files in file name order."""
    line = F.concat(
        F.col(key_col).cast("string"), F.lit("\t"), F.col(value_col).cast("string")
    )
    write_lines(df.orderBy(key_col).select(line.alias("line")), "line", path)


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read lines into ``key`` and ``value`` string columns, splitting on the first tab."""
    fields = F.split("line", "\t", 2)
    lines = read_written_lines(spark, path)
    return lines.select(fields[0].alias("key"), F.get(fields, 1).alias("value"))


def _bypass_stream_metadata(root: Location) -> str:
    """Return a path that makes Spark list the files instead of using a file sink's metadata log."""
    return root.pattern if (root / "_spark_metadata").exists() else root.literal


def _is_spark_readable(decompress: bool) -> Column:
    """Build a predicate on the file name only, so Spark prunes other files without opening them."""
    return (
        F.lit(True)
        if decompress
        else ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    )


def _list_skipped_files(root: Location, decompress: bool) -> DataFrame:
    """List the non-hidden files that Spark's reader skips."""
    file_path = F.col("file_path")
    is_skipped = file_path.rlike(_IN_PROGRESS_UPLOAD_PATTERN) | (
        file_path.rlike(_COMPRESSED_FILE_PATTERN) & F.lit(not decompress)
    )
    return _list_visible_files(root).where(is_skipped)


def _list_visible_files(root: Location) -> DataFrame:
    manifest = list_files(root.spark, str(root))
    return manifest.where(~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)).select(
        "file_path", "size_bytes"
    )


def _to_lines(text_df: DataFrame, root: Location) -> DataFrame:
    uri = F.col("_metadata.file_path")
    file_path = _relative_path(uri, root)
    # Spark's file listing skips most hidden paths, but not names such as "_a=b".
    is_visible = ~uri.contains("/_") | ~file_path.rlike(r"(\A|/)_")
    return text_df.where(is_visible).select(
        file_path.alias("file_path"), decode_utf8(F.col("value")).alias("line")
    )


def _relative_path(uri: Column, root: Location) -> Column:
    prefix_pattern = rf"\A[^:/]+:(?://[^/]*+)?+(?:/[^/]++){{0,{root.depth}}}/"
    encoded_path = F.regexp_replace(uri, prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
