"""Parquet datasets with atomic replace and append, and snapshot isolation for readers.

Each write creates a new subdirectory (a part), then commits by publishing a small manifest that
lists the current parts. Readers therefore never see a partial write, and a failed write needs no
cleanup. Existing files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellworks.sources.filesystem import Location

COMPRESSION = "zstd"
MAX_PARTS = 8
_MANIFESTS = "_manifests"
_PART_PREFIX = "write-"

Parts = dict[str, dict[str, Any]]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one dataset version. ``parts`` maps subdirectory names to their statistics."""

    number: int
    schema: dict[str, Any]
    parts: Parts
    settings: dict[str, Any]

    def rows(self, part_names: Sequence[str]) -> int:
        return sum(self.parts[name]["rows"] for name in part_names)

    def parts_by_size(self) -> list[str]:
        return sorted(self.parts, key=lambda name: self.rows([name]))

    def parts_to_merge(self) -> list[str]:
        """Select the smallest parts for compaction once the part count exceeds ``MAX_PARTS``.

        After the first two, selection stops at a part with more rows than all selected so far.
        A large part is therefore rewritten only after about as many new rows have been added.
        """
        if len(self.parts) <= MAX_PARTS:
            return []
        selected = []
        for name in self.parts_by_size():
            if len(selected) >= 2 and self.rows([name]) > self.rows(selected):
                break
            selected.append(name)
        return selected

    def parts_other_than(self, part_names: Sequence[str]) -> Parts:
        return {
            name: stats for name, stats in self.parts.items() if name not in part_names
        }


def write_sorted(
    frame: DataFrame, sort_columns: Sequence[Column | str], path: str
) -> None:
    """Write a plain directory of sorted, range-partitioned Parquet files; fail if it exists."""
    with Location(frame.sparkSession, path).creating() as staging_dir:
        frame.orderBy(*sort_columns).write.parquet(
            str(staging_dir), compression=COMPRESSION
        )


class Dataset:
    """A versioned, single-writer Parquet dataset. A second concurrent writer fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._last_seen = 0

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or None if nothing has been published.

        The manifest directory is listed only if the cached version number is missing or stale.
        """
        latest_file = self._manifest_file(self._last_seen)
        if (
            not latest_file.exists()
            or self._manifest_file(self._last_seen + 1).exists()
        ):
            latest_file = (self.location / _MANIFESTS).last_child("*.json")
        if latest_file is None:
            return None
        current = Manifest(**json.loads(latest_file.read_text()))
        self._last_seen = current.number
        return current

    def manifest_for_write(self) -> Manifest | None:
        """Like ``manifest``, but raise if the path contains something other than a dataset."""
        current = self.manifest()
        if current is None and any(
            name != _MANIFESTS and not name.startswith(_PART_PREFIX)
            for name in self.location.child_names()
        ):
            raise FileExistsError(
                f"{self.location} holds other files; load them into a new table"
            )
        return current

    def was_begun(self) -> bool:
        """Return whether any write has started at this path, committed or not."""
        return self.location.last_child(f"{_PART_PREFIX}*") is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        current = self.manifest()
        if current is None:
            raise FileNotFoundError(f"No dataset at {self.location}")
        return self.read_parts(current, list(current.parts))

    def replace(self, frame: DataFrame, **settings: Any) -> None:
        """Replace the dataset's contents with ``frame``, creating the dataset if needed."""
        current = self.manifest_for_write()
        self.publish(current, frame.schema, self.write_part(frame), settings)

    def append(self, frame: DataFrame, **settings: Any) -> None:
        """Append the rows of ``frame``, creating the dataset if needed."""
        current = self.manifest_for_write()
        parts = {**(current.parts if current else {}), **self.write_part(frame)}
        current = self.publish(current, frame.schema, parts, settings)
        if small_parts := current.parts_to_merge():
            compacted = self.write_part(
                self.read_parts(current, small_parts).hint("rebalance")
            )
            parts = {**current.parts_other_than(small_parts), **compacted}
            self.publish(current, frame.schema, parts, settings)

    def unused_paths(self) -> list[str]:
        """List old manifests and unreferenced parts, safe to delete while the dataset is idle."""
        current = self.manifest()
        manifest_dir = self.location / _MANIFESTS
        part_names = {
            name
            for name in self.location.child_names()
            if name.startswith(_PART_PREFIX)
        }
        unreferenced_parts = sorted(part_names - set(current.parts if current else ()))
        manifest_names = sorted(
            name for name in manifest_dir.child_names() if name.endswith(".json")
        )
        return [
            *(f"{self.location}/{name}" for name in unreferenced_parts),
            *(f"{manifest_dir}/{name}" for name in manifest_names[:-1]),
        ]

    def read_parts(self, manifest: Manifest, part_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(
            *(f"{self.location.literal}/{name}" for name in part_names)
        )

    def write_part(self, frame: DataFrame, **metrics: Column) -> Parts:
        """Write a part and return its manifest entry. Readers cannot see it until published."""
        name = f"{_PART_PREFIX}{uuid.uuid4().hex}"
        observation = Observation()
        aggregates = (
            metric.alias(metric_name) for metric_name, metric in metrics.items()
        )
        frame.observe(
            observation, F.count("*").alias("rows"), *aggregates
        ).write.parquet(f"{self.location}/{name}", compression=COMPRESSION)
        return {name: observation.get}

    def publish(
        self,
        previous: Manifest | None,
        schema: StructType,
        parts: Parts,
        settings: dict[str, Any],
    ) -> Manifest:
        """Commit ``parts`` as the version after ``previous``; fail if that version exists."""
        version = previous.number + 1 if previous else 1
        non_empty_parts = {
            name: stats for name, stats in parts.items() if stats["rows"]
        }
        manifest = Manifest(version, schema.jsonValue(), non_empty_parts, settings)
        self._manifest_file(version).write_text(json.dumps(asdict(manifest)))
        self._last_seen = version
        return manifest

    def _manifest_file(self, version: int) -> Location:
        return self.location / f"{_MANIFESTS}/{version:012d}.json"
