"""File reassembly from out-of-order or duplicated lines."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.operators.lines import distinct_lines
from cellworks.plans.sizing import checkpoint_sized, repartition_by_keys
from cellworks.sources.filesystem import Location

BLOCKS_PER_SEGMENT = 256
_BUFFER_BYTES = 1 << 20
_SEGMENT_KEY = ("file_id", "segment")
_STAGED_SEGMENT_SCHEMA = "file_id BIGINT, segment BIGINT, draft STRING"
_REPORT_SCHEMA = "file_id BIGINT, size_bytes BIGINT, sha256_hex STRING, written BOOLEAN"


def reassemble_files(lines: DataFrame, path: str) -> DataFrame:
    """Write ``<file_id>.txt`` from the non-null lines of each file, in ``byte_offset`` order.

    Returns ``(file_id, size_bytes, sha256_hex, written)``, computed from the output files. Existing
    files are left unchanged and have ``written`` set to false, so an interrupted job is safe to
    rerun. Spark sorts lines within each block and writes 64 MB segments in parallel, so even for
    a very large file, the only single-task work is concatenating the finished segments.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("byte_offset", "line")))["line"]
    blocks = (
        distinct_lines(lines.select("file_id", "byte_offset", "line"))
        .withColumn("line", F.concat("line", F.lit("\n")))
        .groupBy("file_id", "block")
        .agg(F.array_join(sorted_lines, "").cast("binary").alias("content"))
        .withColumn("segment", F.floor(F.col("block") / BLOCKS_PER_SEGMENT))
    )
    with Location(lines.sparkSession, path).workbench() as staging_dir:
        segments = checkpoint_sized(
            repartition_by_keys(blocks, *_SEGMENT_KEY)
            .sortWithinPartitions("file_id", "block")
            .mapInArrow(
                partial(_write_segments, staging_dir.uri), _STAGED_SEGMENT_SCHEMA
            )
        )
        files = (
            repartition_by_keys(segments.frame, "file_id")
            .groupBy("file_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("segment", "draft")))[
                    "draft"
                ].alias("parts")
            )
        )
        return checkpoint_sized(
            files.mapInArrow(partial(_commit_files, staging_dir.uri), _REPORT_SCHEMA)
        ).frame


def _write_segments(
    drafts_uri: str, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = fs.FileSystem.from_uri(drafts_uri)
    rows = chain.from_iterable(batch.to_pylist() for batch in blocks)
    for (file_id, segment), segment_rows in groupby(rows, itemgetter(*_SEGMENT_KEY)):
        staging_path = _write_staging_file(
            filesystem, staging_dir, map(itemgetter("content"), segment_rows)
        )
        yield pa.record_batch(
            {"file_id": [file_id], "segment": [segment], "draft": [staging_path]}
        )


def _commit_files(
    drafts_uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate segments into output files, leaving the segments in place for task retries."""
    filesystem, staging_dir = fs.FileSystem.from_uri(drafts_uri)

    def commit_file(file_id: int, parts: list[str]) -> dict:
        target_path = posixpath.join(posixpath.dirname(staging_dir), f"{file_id}.txt")
        should_write = not filesystem.get_file_info(target_path).is_file
        digest = hashlib.sha256()
        if should_write:
            filesystem.move(
                _write_staging_file(
                    filesystem, staging_dir, _read_chunks(filesystem, parts)
                ),
                target_path,
            )
        for chunk in _read_chunks(filesystem, [target_path]):
            digest.update(chunk)
        return {
            "file_id": file_id,
            "size_bytes": filesystem.get_file_info(target_path).size,
            "sha256_hex": digest.hexdigest().upper(),
            "written": should_write,
        }

    for batch in files:
        yield pa.RecordBatch.from_pylist(
            [commit_file(**file) for file in batch.to_pylist()]
        )


def _write_staging_file(
    filesystem: fs.FileSystem, staging_dir: str, chunks: Iterable[bytes]
) -> str:
    staging_path = posixpath.join(staging_dir, uuid.uuid4().hex)
    with filesystem.open_output_stream(staging_path, compression=None) as output:
        output.writelines(chunks)
    return staging_path


def _read_chunks(filesystem: fs.FileSystem, paths: list[str]) -> Iterator[bytes]:
    for path in paths:
        with filesystem.open_input_file(path) as file:
            yield from iter(partial(file.read, _BUFFER_BYTES), b"")
