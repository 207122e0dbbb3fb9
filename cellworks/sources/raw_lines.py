"""Line reader that treats the files in a manifest as raw bytes, regardless of file name."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.values import decode_utf8
from cellworks.plans.sizing import shuffle_partitions
from cellworks.sources.filesystem import Location

CHUNK_BYTES = 8 << 20
_SEARCH_BYTES = 1 << 16
_LINE_ENDING = re.compile(rb"\r\n|\r|\n")


def read_raw_lines(
    manifest: DataFrame, root: Location, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read ``(file_path, line)`` rows for a batch or streaming manifest of files under ``root``.

    Files are split into chunks that are distributed across tasks. Each line belongs to the chunk
    in which it starts.
    """
    chunk_offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(chunk_bytes))
    return (
        manifest.where(F.col("size_bytes") > 0)
        .select("file_path", F.explode(chunk_offsets).alias("start"))
        .repartition(shuffle_partitions(manifest.sparkSession), "file_path", "start")
        .mapInArrow(
            partial(_read_chunks, root.uri, chunk_bytes),
            "file_path STRING, line BINARY",
        )
        .withColumn("line", decode_utf8(F.col("line")))
    )


def _read_chunks(
    folder_uri: str, chunk_bytes: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(folder_uri)
    for batch in chunks:
        for file_path, offset in zip(
            batch["file_path"].to_pylist(), batch["start"].to_pylist()
        ):
            with filesystem.open_input_file(f"{root}/{file_path}") as file:
                start, end = (
                    _next_line_start(file, pos)
                    for pos in (offset, offset + chunk_bytes)
                )
                content = file.read_at(end - start, start)
            lines = (
                content if start else content.removeprefix(codecs.BOM_UTF8)
            ).splitlines()
            file_paths = pa.repeat(file_path, len(lines))
            yield pa.record_batch(
                {"file_path": file_paths, "line": pa.array(lines, pa.binary())}
            )


def _next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for pos in range(offset - 1, file.size(), _SEARCH_BYTES):
        line_ending = _LINE_ENDING.search(file.read_at(_SEARCH_BYTES + 1, pos))
        if line_ending and line_ending.start() < _SEARCH_BYTES:
            return pos + line_ending.end()
    return file.size()
