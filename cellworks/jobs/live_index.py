"""Incremental maintenance of a secondary index as batches of puts are applied to its table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellworks.functions.columns import Columns
from cellworks.jobs.tables import get_allowed_families
from cellworks.operators.index import (
    entries_to_cells,
    diff_indexes,
    build_index_entries,
    row_key_suffix,
)
from cellworks.operators.puts import valid_puts_to_cells
from cellworks.operators.rows import select_columns
from cellworks.operators.versions import latest_cells
from cellworks.plans.joins import filter_requested_keys
from cellworks.plans.sizing import SizedFrame, checkpoint_sized
from cellworks.sources.filesystem import Location
from cellworks.sources.tables import PRECEDENCE, CellTable

CELLS_PER_BUCKET = 50_000
MAX_BUCKETS = 1 << 16
WRITES_PER_EXTRACT = 256
_BUCKET_COUNT_FILE = "_buckets"


class LiveIndex:
    """Applies puts to a table and updates only the affected index entries.

    Previous values are read from an extract of the indexed columns in ``folder`` instead of the
    table. The extract is partitioned so that rows whose index keys could collide share a bucket.
    Each batch reads the affected buckets once and appends its own cells to them.

    The extract is rebuilt after any external write to the table, and after ``WRITES_PER_EXTRACT``
    writes to compact small files. All extracts except the latest are safe to delete.
    """

    def __init__(
        self,
        table: CellTable,
        columns: Columns,
        index: CellTable,
        folder: str,
        cells_per_bucket: int = CELLS_PER_BUCKET,
    ):
        self._table = table
        self._columns = columns
        self._index = index
        self._folder = Location(table.spark, folder)
        self._cells_per_bucket = cells_per_bucket

    def apply_puts(
        self, puts: DataFrame, families: Collection[str] | None = None
    ) -> None:
        """Apply the valid puts to the table and its index.

        The index is written first, so if the job fails before the table write, a retry computes
        the same changes. Writing the table first would lose track of which entries are stale.
        """
        cells = valid_puts_to_cells(puts, get_allowed_families(self._table, families))
        self._table.create_if_absent()
        extract_dir = self._current_extract()
        bucket = _bucket_id(int((extract_dir / _BUCKET_COUNT_FILE).read_text()))
        indexed_cells = self._table.as_logged(select_columns(cells, self._columns))
        updates = checkpoint_sized(
            latest_cells(indexed_cells, PRECEDENCE), buckets=F.collect_set(bucket)
        )
        if updates.rows:
            entries = self._changed_entries(extract_dir, updates)
            self._index.apply_changes(entries_to_cells(entries, self._index.next_ts()))
        self._table.upsert_logged(cells)
        if updates.rows:
            _append_to_buckets(updates.frame, bucket, extract_dir)
        self._seal(extract_dir).write_text("")

    def _changed_entries(self, extract_dir: Location, updates: SizedFrame) -> DataFrame:
        """Return each changed index key with its new source key, which is null for a deletion."""
        # Empty buckets have no directory, so the glob also matches a file that readers ignore.
        names = [
            _BUCKET_COUNT_FILE,
            *(f"bucket={bucket_id}" for bucket_id in updates.figures["buckets"]),
        ]
        reader = updates.frame.sparkSession.read.schema(updates.frame.schema)
        path_glob = f"{extract_dir.literal}/{{{','.join(names)}}}"
        stored_cells = reader.parquet(path_glob, recursiveFileLookup=True)
        key_suffix = row_key_suffix().alias("tail")
        candidate_cells = filter_requested_keys(
            stored_cells.select("*", key_suffix), updates.select(key_suffix), ["tail"]
        )
        previous_cells = checkpoint_sized(candidate_cells.drop("tail")).frame

        def build_entries(cells: DataFrame) -> DataFrame:
            visible_cells = latest_cells(cells, PRECEDENCE).dropna(subset="value")
            return build_index_entries(visible_cells, self._columns, on_missing="skip")

        changes = diff_indexes(
            build_entries(previous_cells),
            build_entries(previous_cells.unionByName(updates.frame)),
        )
        return changes.select("index_key", F.col("new_source_key").alias("source_key"))

    def _current_extract(self) -> Location:
        table_version = self._table.dataset.manifest().number
        extract_dir = self._folder.last_child("[0-9]*")
        within_write_limit = (
            extract_dir and table_version - int(extract_dir.name) < WRITES_PER_EXTRACT
        )
        if within_write_limit and self._seal(extract_dir).exists():
            return extract_dir
        cells = checkpoint_sized(
            select_columns(self._table.read_contenders(), self._columns)
        )
        num_buckets = min(cells.rows // self._cells_per_bucket + 1, MAX_BUCKETS)
        extract_dir = self._folder / f"{table_version:012d}"
        with extract_dir.creating() as staging_dir:
            _append_to_buckets(cells.frame, _bucket_id(num_buckets), staging_dir)
            (staging_dir / _BUCKET_COUNT_FILE).write_text(str(num_buckets))
            self._seal(staging_dir).write_text("")
        return extract_dir

    def _seal(self, extract_dir: Location) -> Location:
        """Return the marker file path that flags an extract as in sync with the current table."""
        return extract_dir / f"_matches-{self._table.dataset.manifest().number}"


def _bucket_id(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(row_key_suffix()), F.lit(num_buckets))


def _append_to_buckets(cells: DataFrame, bucket: Column, output_dir: Location) -> None:
    bucketed_cells = cells.withColumn("bucket", bucket).hint("rebalance", "bucket")
    bucketed_cells.write.parquet(str(output_dir), mode="append", partitionBy="bucket")
