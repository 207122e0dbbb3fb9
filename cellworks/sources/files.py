"""Distributed listing, writing and copying of directory trees.

Spark's built-in listing skips empty and hidden files and collects every path on the driver.
These functions access the file system through Arrow on the executors instead.
"""

from __future__ import annotations

import os
import posixpath
import shutil
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.plans.sizing import checkpoint_sized, shuffle_partitions
from cellworks.sources.filesystem import Location

ENTRIES_PER_TASK = 1_000
ENTRIES_PER_BATCH = 10_000
_COPY_BUFFER_BYTES = 1 << 20
_ENTRY_SCHEMA = "file_path STRING, size_bytes BIGINT, is_pending BOOLEAN"


def list_files(
    spark: SparkSession, path: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list files under ``path`` as a ``(file_path, file_name, size_bytes)`` manifest.

    No files are filtered out, and ``file_path`` is relative to the directory. Each task recurses
    until it has seen ``entries_per_task`` entries, then returns the unvisited subdirectories to be
    repartitioned for the next pass. This spreads the listing of a skewed tree across the cluster.
    """
    root = Location(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"{root} does not exist")
    if root.is_file():
        name = F.lit(root.name)
        return spark.range(1).select(
            name.alias("file_path"),
            name.alias("file_name"),
            F.lit(root.size()).cast("long").alias("size_bytes"),
        )
    walk_fn = partial(_walk_partition, root.uri, entries_per_task)
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    listings = []
    while True:
        entries = pending_dirs.mapInArrow(walk_fn, _ENTRY_SCHEMA)
        checkpoint = checkpoint_sized(entries, pending=F.count_if("is_pending"))
        listings.append(checkpoint.frame.where(~F.col("is_pending")))
        if not checkpoint.figures["pending"]:
            break
        num_partitions = min(
            checkpoint.figures["pending"], spark.sparkContext.defaultParallelism
        )
        pending_dirs = checkpoint.frame.where("is_pending").repartition(num_partitions)
    return reduce(DataFrame.unionByName, listings).select(
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "size_bytes",
    )


def write_files(files: DataFrame, path: str) -> None:
    """Write each row's ``raw_bytes`` to its ``file_path`` under ``path``.

    Each file is written atomically, so a stream can safely watch the directory. An existing file
    with identical content is skipped, which makes task retries idempotent. An existing file with
    different content fails the job.
    """
    with Location(files.sparkSession, path).workbench() as staging_dir:
        contents = files.select("file_path", "raw_bytes")
        contents.mapInArrow(
            partial(_write_partition, staging_dir.uri), "file_path STRING"
        ).count()


def copy_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a file or tree to another directory or file system accessible to the executors.

    Returns the source manifest with a ``copied`` column, which is false if the target already had
    an identical file. A conflicting file is left unchanged and fails the job. Files are streamed
    and written atomically, so an interrupted copy is safe to rerun.
    """
    manifest = list_files(spark, source)
    source_location = Location(spark, source)
    source_dir = (
        source_location.parent if source_location.is_file() else source_location
    )
    repartitioned = manifest.repartition(shuffle_partitions(spark), "file_path")
    with Location(spark, target).workbench() as staging_dir:
        copy_fn = partial(_copy_partition, source_dir.uri, staging_dir.uri)
        report = repartitioned.mapInArrow(
            copy_fn, f"{manifest.schema.toDDL()}, copied BOOLEAN"
        )
        return checkpoint_sized(report).frame


def _walk_partition(
    root_uri: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start_dirs = (
        directory for batch in batches for directory in batch["file_path"].to_pylist()
    )
    entries = _walk_folders(*fs.FileSystem.from_uri(root_uri), start_dirs, budget)
    while rows := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            [*map(list, zip(*rows))], ["file_path", "size_bytes", "is_pending"]
        )


def _walk_folders(
    filesystem: fs.FileSystem, root: str, start_dirs: Iterator[str], budget: int
) -> Iterator[tuple[str, int, bool]]:
    """Walk ``start_dirs`` breadth-first, yielding ``(path, size, is_pending)`` entries.

    Every start directory is listed. After ``budget`` entries, recursion stops and unvisited
    subdirectories are yielded as pending.
    """
    for start_dir in start_dirs:
        queue = deque([start_dir])
        while queue and (budget > 0 or queue[0] == start_dir):
            directory = queue.popleft()
            for name, size in _list_children(
                filesystem, posixpath.join(root, directory)
            ):
                budget -= 1
                if size is None and budget > 0:
                    queue.append(posixpath.join(directory, name))
                else:
                    yield posixpath.join(directory, name), size or 0, size is None
        yield from ((directory, 0, True) for directory in queue)


def _list_children(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each child's name and size (None for directories). Only local listings are lazy."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.stat().st_size if entry.is_file() else None
    else:
        for child in filesystem.get_file_info(fs.FileSelector(folder)):
            if child.type in (fs.FileType.File, fs.FileType.Directory):
                yield child.base_name, child.size if child.is_file else None


def _write_partition(
    drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, staging_dir = fs.FileSystem.from_uri(drafts_uri)
    for batch in batches:
        for name, content in zip(batch["file_path"].to_pylist(), batch["raw_bytes"]):
            _write_if_absent(
                filesystem,
                staging_dir,
                name,
                partial(pa.BufferReader, content.as_buffer()),
            )
        yield batch.select(["file_path"])


def _copy_partition(
    source_uri: str, drafts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_fs, source_root = fs.FileSystem.from_uri(source_uri)
    target_fs, staging_dir = fs.FileSystem.from_uri(drafts_uri)
    for batch in batches:
        copied = [
            _write_if_absent(
                target_fs,
                staging_dir,
                name,
                partial(source_fs.open_input_file, f"{source_root}/{name}"),
            )
            for name in batch["file_path"].to_pylist()
        ]
        yield batch.append_column("copied", pa.array(copied, pa.bool_()))


def _write_if_absent(
    filesystem: fs.FileSystem,
    staging_dir: str,
    name: str,
    open_content: Callable[[], pa.NativeFile],
) -> bool:
    """Write a file under the parent of ``staging_dir``, unless an identical one already exists."""
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a path below the folder")
    target = posixpath.join(posixpath.dirname(staging_dir), name)
    if filesystem.get_file_info(target).is_file:
        with open_content() as content, filesystem.open_input_file(target) as existing:
            if _contents_equal(content, existing):
                return False
        raise FileExistsError(f"{target} exists with other content")
    staging_path = posixpath.join(staging_dir, uuid.uuid4().hex)
    with open_content() as content, filesystem.open_output_stream(
        staging_path, compression=None
    ) as output:
        shutil.copyfileobj(content, output, _COPY_BUFFER_BYTES)
    filesystem.create_dir(posixpath.dirname(target))
    filesystem.move(staging_path, target)
    return True


def _contents_equal(left: pa.NativeFile, right: pa.NativeFile) -> bool:
    blocks = iter(partial(left.read, _COPY_BUFFER_BYTES), b"")
    return left.size() == right.size() and all(
        right.read(len(block)) == block for block in blocks
    )
