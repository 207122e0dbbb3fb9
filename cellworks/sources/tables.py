"""Wide-column tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import CELL_FIELDS, COLUMN_KEY, TEXT_CELL_SCHEMA
from cellworks.functions.values import now_millis, required
from cellworks.operators.versions import (
    DEFAULT_MAX_VERSIONS,
    latest_cells,
    rank_versions,
    prune_versions_for_sort,
)
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import SizedFrame, broadcast_limit
from cellworks.sources.datasets import Dataset, Manifest, Parts

# Tie-breakers for cells with the same column and ts: the latest write wins, then the latest put.
PRECEDENCE = ("write_no", "put_id")

# Writer hint for the number of versions per column. "many" is always safe, "few" skips the
# shuffle that prunes hot columns, and "one" also skips version ranking.
VersionsPerColumn = Literal["many", "few", "one"]

# Maps each allowed column family to the number of versions it retains per column.
Families = Mapping[str, int]

_DOMINANT_FACTOR = 4
_HASH_ROW_BYTES = 16


class CellTable:
    """A table of cells, stored compressed and sorted by row key.

    Upserts are merge-on-read: each writes only its own cells as a new part, so its cost scales
    with the size of the change rather than the table. A plain Parquet file or directory of raw
    cells can also be opened as a read-only table.

    Column families can be declared when the table is created or replaced. A write containing an
    undeclared family then fails atomically. Without a declaration, any family is accepted.

    Args:
        max_versions: versions to retain per column when the table is created or replaced.
            Upserts use the table's existing limit.
        schema: schema of plain Parquet input, used to skip schema inference.
        families: per-family version limits for a new table. Overrides ``max_versions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_versions: int = DEFAULT_MAX_VERSIONS,
        schema: str | None = None,
        families: Families | None = None,
    ):
        if max_versions < 1:
            raise ValueError(f"A table keeps at least one version, not {max_versions}")
        self.spark = spark
        self.dataset = Dataset(spark, path)
        self._new_limit = max_versions
        self._new_families = families
        self._raw_schema = schema

    @property
    def name(self) -> str:
        return self.dataset.location.name.removesuffix(".parquet")

    @property
    def path(self) -> str:
        return str(self.dataset.location)

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.dataset.manifest() is not None

    def max_versions(self) -> int:
        return self._limit(self.dataset.manifest())

    def families(self) -> Families | None:
        """Return the declared column families, if any."""
        return self._settings(self.dataset.manifest())["families"]

    def newest_ts(self) -> int | None:
        """Return the maximum timestamp without scanning the data, or None for an empty table."""
        manifest = self.dataset.manifest()
        part_stats = manifest.parts.values() if manifest else ()
        return max((stats["newest_ts"] for stats in part_stats), default=None)

    def next_ts(self) -> int:
        """Return a timestamp that keeps the next write visible even if the clock moved back."""
        return max(now_millis(), self.newest_ts() or 0)

    def read(self) -> DataFrame:
        """Read all stored cell versions. Row key and column filters are pushed down to Parquet."""
        manifest = self.dataset.manifest()
        if manifest is None:
            return self._read_raw()
        return self._merged(manifest, self._limit(manifest))

    def read_latest(self) -> DataFrame:
        """Read the latest version of each column."""
        manifest = self.dataset.manifest()
        return (
            latest_cells(self._read_raw())
            if manifest is None
            else self._merged(manifest, 1)
        )

    def read_contenders(self) -> DataFrame:
        """Read each part's latest cells with ``PRECEDENCE``, including tombstones (null values)."""
        return self.dataset.read().where(F.col("age") == 1).drop("age")

    def as_logged(self, cells: DataFrame) -> DataFrame:
        """Format cells as ``upsert_logged`` would store them now, matching ``read_contenders``."""
        settings = self._settings(self.dataset.manifest())
        return _to_storage_format(cells, settings, put_id=F.col("put_id")).drop("age")

    def create_if_absent(self, schema: str = TEXT_CELL_SCHEMA) -> bool:
        """Create an empty table unless one already exists. Return whether it was created."""
        if self.dataset.manifest_for_write():
            return False
        settings = self._settings(None)
        empty_df = _to_storage_format(self.spark.createDataFrame([], schema), settings)
        self.dataset.publish(None, empty_df.schema, {}, settings)
        return True

    def replace(
        self,
        cells: DataFrame,
        per_column: VersionsPerColumn = "many",
        families: Families | None = None,
    ) -> None:
        """Overwrite the table with ``cells``. The old data stays readable until the write commits.

        Declared families are preserved unless ``families`` overrides them.
        """
        prev_manifest = self.dataset.manifest_for_write()
        settings = _increment_write_no(
            self._new_settings(families or self._settings(prev_manifest)["families"])
        )
        df = _to_storage_format(cells, settings)
        parts = self._write(df, settings, per_column)
        self.dataset.publish(prev_manifest, df.schema, parts, settings)

    def upsert(self, cells: DataFrame, per_column: VersionsPerColumn = "many") -> None:
        """Upsert cells by column key and ``ts``, creating the table if needed."""
        prev_manifest = self.dataset.manifest_for_write()
        settings = _increment_write_no(self._settings(prev_manifest))
        self._add(
            prev_manifest, _to_storage_format(cells, settings), settings, per_column
        )

    def upsert_logged(self, cells: DataFrame) -> None:
        """Upsert cells that have a ``put_id`` from a write log.

        Ties between these cells are broken by ``put_id`` rather than call order, so replaying a
        log is idempotent and independent of ordering and batching.
        """
        prev_manifest = self.dataset.manifest_for_write()
        settings = self._settings(prev_manifest)
        self._add(
            prev_manifest,
            _to_storage_format(cells, settings, F.col("put_id")),
            settings,
            "many",
        )

    def apply_changes(self, cells: DataFrame) -> None:
        """Write one cell per column to a single-version table; a null value deletes the column."""
        prev_manifest = self.dataset.manifest_for_write()
        if self._limit(prev_manifest) != 1:
            raise ValueError(
                f"Cannot delete from {self.name}, which keeps several versions"
            )
        settings = _increment_write_no(self._settings(prev_manifest))
        self._add(
            prev_manifest,
            _to_storage_format(cells, settings, may_delete=True),
            settings,
            "one",
        )

    def delete_rows(self, row_keys: SizedFrame) -> None:
        """Rewrite the table without the rows matching the given distinct ``row_key`` values."""
        manifest = self.dataset.manifest()
        stored_df = self.dataset.read()
        remaining_df = lookup_join(stored_df, row_keys, ["row_key"], "left_anti")
        parts = self._write(remaining_df, manifest.settings, "few", drop_deletions=True)
        self.dataset.publish(manifest, stored_df.schema, parts, manifest.settings)

    def compact(self) -> None:
        """Merge all parts into one so that reads no longer need a shuffle."""
        manifest = self.dataset.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No table at {self.path}")
        if len(manifest.parts) > 1:
            self._merge_parts(manifest, list(manifest.parts))

    def _limit(self, manifest: Manifest | None) -> int:
        return self._settings(manifest)["max_versions"]

    def _settings(self, manifest: Manifest | None) -> dict[str, Any]:
        if manifest is None:
            return self._new_settings(self._new_families)
        return {"families": None, **manifest.settings}

    def _new_settings(self, families: Families | None) -> dict[str, Any]:
        if families is None:
            return {"max_versions": self._new_limit, "families": None, "write_no": 0}
        if min(families.values(), default=0) < 1:
            raise ValueError(
                f"Declare families that keep at least one version, not {families}"
            )
        return {
            "max_versions": max(families.values()),
            "families": dict(families),
            "write_no": 0,
        }

    def _read_raw(self) -> DataFrame:
        if self.dataset.was_begun():
            raise FileNotFoundError(f"No write to {self.path} has finished yet")
        reader = (
            self.spark.read.schema(self._raw_schema)
            if self._raw_schema
            else self.spark.read
        )
        return reader.parquet(self.dataset.location.literal).select(*CELL_FIELDS)

    def _merged(self, manifest: Manifest, max_versions: int) -> DataFrame:
        """Merge parts on read. For a much larger base part, shuffle only its changed columns."""

        def scan_parts(part_names: Sequence[str]) -> DataFrame:
            return self.dataset.read_parts(manifest, part_names).where(
                F.col("age") <= max_versions
            )

        part_names = manifest.parts_by_size()
        if len(part_names) <= 1:
            return _drop_tombstones(scan_parts(part_names))
        *delta_parts, base_part = part_names
        delta_row_count = manifest.rows(delta_parts)
        fits_broadcast = delta_row_count * _HASH_ROW_BYTES <= broadcast_limit(
            self.spark
        )
        if (
            not fits_broadcast
            or manifest.rows([base_part]) < _DOMINANT_FACTOR * delta_row_count
        ):
            return _drop_tombstones(
                _apply_retention(
                    scan_parts(part_names), max_versions, manifest.settings
                )
            )
        column_hash = F.xxhash64(*COLUMN_KEY)
        delta_hashes = F.broadcast(
            scan_parts(delta_parts).select(column_hash.alias("changed"))
        )
        matched_df, unmatched_df = (
            scan_parts([base_part]).join(
                delta_hashes, column_hash == F.col("changed"), how
            )
            for how in ("left_semi", "left_anti")
        )
        merged_df = _apply_retention(
            matched_df.unionByName(scan_parts(delta_parts)),
            max_versions,
            manifest.settings,
        )
        return _drop_tombstones(unmatched_df.unionByName(merged_df))

    def _add(
        self,
        prev_manifest: Manifest | None,
        df: DataFrame,
        settings: dict[str, Any],
        per_column: VersionsPerColumn,
    ) -> None:
        stored_types = prev_manifest and [
            field["type"] for field in prev_manifest.schema["fields"]
        ]
        if stored_types and stored_types != [
            field.dataType.jsonValue() for field in df.schema
        ]:
            raise TypeError(
                f"The cells' key and value types differ from those of {self.name}"
            )
        parts = {
            **(prev_manifest.parts if prev_manifest else {}),
            **self._write(df, settings, per_column),
        }
        manifest = self.dataset.publish(prev_manifest, df.schema, parts, settings)
        if parts_to_merge := manifest.parts_to_merge():
            self._merge_parts(manifest, parts_to_merge)

    def _merge_parts(self, manifest: Manifest, part_names: Sequence[str]) -> None:
        other_parts = manifest.parts_other_than(part_names)
        df = self.dataset.read_parts(manifest, part_names)
        merged_parts = self._write(
            df, manifest.settings, "few", drop_deletions=not other_parts
        )
        self.dataset.publish(
            manifest, df.schema, {**other_parts, **merged_parts}, manifest.settings
        )

    def _write(
        self,
        df: DataFrame,
        settings: dict[str, Any],
        per_column: VersionsPerColumn,
        drop_deletions: bool = False,
    ) -> Parts:
        """Write one part, range-partitioned by column key so a very wide row can span files."""
        max_versions = settings["max_versions"]
        if per_column == "many":
            df = prune_versions_for_sort(df, max_versions, PRECEDENCE)
        if per_column != "one":
            df = _apply_retention(
                df.repartitionByRange(*COLUMN_KEY), max_versions, settings
            )
        if drop_deletions:
            df = df.where(F.col("value").isNotNull())
        sorted_df = df.orderBy(*COLUMN_KEY, F.desc("ts"))
        return self.dataset.write_part(sorted_df, newest_ts=F.max("ts"))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull()).select(*CELL_FIELDS)


def _apply_retention(
    df: DataFrame, max_versions: int, settings: dict[str, Any]
) -> DataFrame:
    """Keep the latest ``max_versions`` of each column, or fewer if its family has a lower limit."""
    ranked_df = rank_versions(df, max_versions, PRECEDENCE)
    for family, limit in (settings.get("families") or {}).items():
        if limit < max_versions:
            ranked_df = ranked_df.where(
                (F.col("family") != family) | (F.col("age") <= limit)
            )
    return ranked_df


def _increment_write_no(settings: dict[str, Any]) -> dict[str, Any]:
    return {**settings, "write_no": settings["write_no"] + 1}


def _to_storage_format(
    cells: DataFrame,
    settings: dict[str, Any],
    put_id: Column | None = None,
    may_delete: bool = False,
) -> DataFrame:
    """Validate cells and add the ``PRECEDENCE`` and ``age`` columns.

    ``age`` is the version's rank within its part. It starts at 1 and is recomputed by ranking.
    """
    required_fields = [
        name for name in CELL_FIELDS if name != "value" or not may_delete
    ]
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in required_fields))
    null_error = F.raise_error("A cell has a null field")
    fields = {name: F.col(name) for name in CELL_FIELDS} | {
        "ts": F.col("ts").cast("long")
    }
    if families := settings["families"]:
        declared_family = F.when(F.col("family").isin(*families), F.col("family"))
        fields["family"] = required(
            declared_family, F.format_string("Undeclared family '%s'", "family")
        )
    return cells.select(
        *(
            F.when(is_complete, fields[name]).otherwise(null_error).alias(name)
            for name in CELL_FIELDS
        ),
        F.lit(settings["write_no"]).cast("long").alias("write_no"),
        F.lit(put_id).cast("long").alias("put_id"),
        F.lit(1).alias("age"),
    )
