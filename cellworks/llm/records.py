"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A record set is a directory with the layout below. All numbers are little-endian.

``shard-*.records``
    Frames of ``length`` (uint64), its checksum (uint32), the payload, and its checksum (uint32).
    Checksums are CRC-32 values, masked by a rotation and an addition so that it is safe to
    checksum data with embedded checksums. A payload contains ``doc_id`` (int64), its non-null
    flag (uint8), the bytes per token (uint8; 2 or 4), and the token ids.
``shard-*.index``
    The byte offset of every frame (uint64), followed by the size of the records file.
``manifest/``
    A Parquet table with one row per shard. Each task attempt writes to a unique file name, and
    only attempts that Spark committed are listed, so retries never duplicate or lose a record.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellworks.llm.batches import (
    SLICE_BYTES,
    Batches,
    iter_groups,
    select_id_and_text,
    share,
    slice_batches,
)
from cellworks.llm.codec import BpeCodec
from cellworks.plans.sizing import shuffle_partitions
from cellworks.sources.filesystem import Location

MASK_ROTATION, MASK_OFFSET = 15, 0xA282EAD8
_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_CHECKSUM_BYTES = struct.calcsize(_CHECKSUM)
_HEADER_BYTES = struct.calcsize(_HEADER)
_BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = "shard INT, name STRING, records BIGINT, tokens BIGINT"
_INDEX_SCHEMA = "name STRING, record BIGINT, offset BIGINT, size BIGINT"

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(OSError):
    """Raised when a frame is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = crc >> MASK_ROTATION | crc << (32 - MASK_ROTATION)
    return struct.pack(_CHECKSUM, (rotated + MASK_OFFSET) & 0xFFFFFFFF)


def frame_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_HEADER, doc_id or 0, doc_id is not None, width)
    payload = header + token_ids.astype(f"<u{width}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> Record:
    """Read the next record from the stream and verify both of its checksums."""

    def read_verified(size: int) -> bytes:
        data = stream.read(size)
        if len(data) < size or stream.read(_CHECKSUM_BYTES) != masked_checksum(data):
            raise CorruptRecordError(
                "A record is cut off or does not match its checksum"
            )
        return data

    payload = read_verified(
        *struct.unpack(_LENGTH, read_verified(struct.calcsize(_LENGTH)))
    )
    doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEADER_BYTES
    )


class RecordSet:
    """A directory of record files, written and read on the executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def write(
        self, docs: DataFrame, codec: BpeCodec, end_id: int | None = None
    ) -> None:
        """Encode every ``text``, append ``end_id``, and store the records in ``doc_id`` order.

        Null text is treated as empty, and each text becomes one record regardless of length.
        Null ids sort first, ties are broken by the CRC-32 of the text, and duplicate rows are
        kept. Other columns are ignored. Empty input produces a record set with no shards.

        Raises:
            FileExistsError: a completed record set already exists at this path.
        """
        if (self.location / "manifest").exists():
            raise FileExistsError(f"{self.location} already holds a record set")
        shared_codec = share(self.spark, codec)
        uri = self.location.uri

        def encode_records(batches: Batches) -> Iterator[Record]:
            for batch in slice_batches(batches):
                token_ids, offsets = shared_codec.value.encode(batch["text"], end_id)
                yield from zip(
                    batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
                )

        shards = (
            select_id_and_text(docs)
            .repartitionByRange("doc_id", F.crc32("text"))
            .sortWithinPartitions("doc_id", F.crc32("text"))
            .mapInArrow(
                lambda batches: _write_shard(encode_records(batches), uri),
                _MANIFEST_SCHEMA,
            )
        )
        with (self.location / "manifest").creating() as staging_path:
            shards.write.parquet(str(staging_path))

    def shards(self) -> DataFrame:
        """Return the manifest ``(shard, name, records, tokens)``, numbered in ``doc_id`` order."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.location / "manifest").literal
        )

    def read(self) -> DataFrame:
        """Scan each shard sequentially and return ``(doc_id, tokens, start)`` per record.

        ``tokens`` holds the ids as 32-bit integers, and ``start`` is the total token count of all
        preceding records. A corrupt or missing record fails the job.
        """
        uri = self.location.uri
        preceding_window = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        start = F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0))
        return self._one_per_task(self.shards().withColumn("start", start)).mapInArrow(
            lambda batches: _batch_records(_scan_shards(batches, uri), "start"),
            "doc_id BIGINT, tokens BINARY, start BIGINT",
        )

    def index(self) -> DataFrame:
        """Return the location of every record as ``(name, record, offset, size)``."""
        uri = self.location.uri
        return self._one_per_task(self.shards()).mapInArrow(
            lambda batches: _read_indexes(batches, uri), _INDEX_SCHEMA
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Return ``(doc_id, tokens, draw)`` ordered by ``draw``, a seeded per-record hash.

        Only index entries are shuffled. Each task then fetches its records by offset.
        """
        uri = self.location.uri
        return (
            self.index()
            .withColumn("draw", F.xxhash64(F.lit(seed), "name", "record"))
            .repartitionByRange(shuffle_partitions(self.spark), "draw")
            .sortWithinPartitions("name", "offset")
            .mapInArrow(
                lambda batches: _batch_records(_fetch(batches, uri), "draw"),
                "doc_id BIGINT, tokens BINARY, draw BIGINT",
            )
            .sortWithinPartitions("draw")
        )

    def _one_per_task(self, shards: DataFrame) -> DataFrame:
        return shards.repartitionByRange(max(self.shards().count(), 1), "shard")


def _write_shard(records: Iterator[Record], uri: str) -> Batches:
    first = next(records, None)
    if first is None:
        return
    fs, base_dir = pyarrow.fs.FileSystem.from_uri(uri)
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
    fs.create_dir(base_dir)
    n_records = n_tokens = offset = 0
    with (
        fs.open_output_stream(
            f"{base_dir}/{name}.records", None, _BUFFER_BYTES
        ) as output,
        fs.open_output_stream(f"{base_dir}/{name}.index", None, _BUFFER_BYTES) as index,
    ):
        for doc_id, token_ids in chain([first], records):
            index.write(struct.pack(_LENGTH, offset))
            offset += output.write(frame_record(doc_id, token_ids))
            n_records, n_tokens = n_records + 1, n_tokens + len(token_ids)
        index.write(struct.pack(_LENGTH, offset))
    shard_ids = pa.array([shard], pa.int32())
    yield pa.record_batch(
        {
            "shard": shard_ids,
            "name": [name],
            "records": [n_records],
            "tokens": [n_tokens],
        }
    )


def _scan_shards(shards: Batches, uri: str) -> Iterator[tuple[Record, int]]:
    fs, base_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
        start = shard["start"]
        path = f"{base_dir}/{shard['name']}.records"
        with fs.open_input_stream(path, None, _BUFFER_BYTES) as stream:
            for _ in range(shard["records"]):
                doc_id, token_ids = read_record(stream)
                yield (doc_id, token_ids), start
                start += len(token_ids)


def _read_indexes(shards: Batches, uri: str) -> Batches:
    fs, base_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for name in chain.from_iterable(batch["name"].to_pylist() for batch in shards):
        with fs.open_input_stream(f"{base_dir}/{name}.index", None) as stream:
            offsets = np.frombuffer(stream.read(), _LENGTH).astype(np.int64)
        sizes = np.diff(offsets)
        yield pa.record_batch(
            {
                "name": pa.repeat(name, len(sizes)),
                "record": np.arange(len(sizes)),
                "offset": offsets[:-1],
                "size": sizes,
            }
        )


def _fetch(entries: Batches, uri: str) -> Iterator[tuple[Record, int]]:
    fs, base_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for shard_entries in iter_groups(entries, "name"):
        with fs.open_input_file(
            f"{base_dir}/{shard_entries['name'][0].as_py()}.records"
        ) as file:
            for entry in shard_entries.to_pylist():
                frame = file.read_at(entry["size"], entry["offset"])
                yield read_record(pa.BufferReader(frame)), entry["draw"]


def _batch_records(records: Iterable[tuple[Record, int]], extra_col: str) -> Batches:
    """Group ``(record, value)`` pairs into size-bounded batches, with values in ``extra_col``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "tokens": pa.binary(), extra_col: pa.int64()}
    )
    rows, batch_bytes = [], 0
    for (doc_id, token_ids), value in records:
        rows.append(
            {
                "doc_id": doc_id,
                "tokens": token_ids.astype("<u4").tobytes(),
                extra_col: value,
            }
        )
        batch_bytes += _HEADER_BYTES + token_ids.nbytes
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
