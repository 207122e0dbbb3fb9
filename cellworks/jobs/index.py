"""Jobs that build and repair secondary index tables and archive rows from indexed tables."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.columns import PAYLOAD_COLUMN, Columns
from cellworks.operators.index import (
    OnMissing,
    cells_to_entries,
    entries_to_cells,
    diff_indexes,
    build_index_entries,
    index_table_name,
)
from cellworks.operators.versions import filter_time_range
from cellworks.plans.joins import lookup_join
from cellworks.plans.sizing import checkpoint_sized
from cellworks.sources.tables import CellTable


def index_table(
    source: CellTable, columns: Columns, index_dir: str | None = None
) -> CellTable:
    """Return the single-version index table for ``columns``, in ``index_dir`` or next to the source."""
    name = quote(index_table_name(source.name, columns), safe="")
    path = f"{index_dir or source.dataset.location.parent}/{name}"
    return CellTable(source.spark, path, families={PAYLOAD_COLUMN.family: 1})


def build_index(
    source: CellTable,
    columns: Columns,
    index_dir: str | None = None,
    on_missing: OnMissing = "error",
    ts: int | None = None,
    as_of: int | None = None,
    replace: bool = False,
) -> CellTable:
    """Index a table on one or more columns and return the index table.

    The index table is created if it does not exist. Otherwise, current entries are upserted and
    stale entries are retained, unless ``replace`` is set. An invalid column list is rejected
    before anything is created.

    Args:
        ts: the timestamp of the index entries; defaults to the current time.
        as_of: index only cell versions strictly before this timestamp.
    """
    index = index_table(source, columns, index_dir)
    entries = build_index_entries(
        filter_time_range(source.read(), end=as_of), columns, on_missing
    )
    write = index.replace if replace else index.upsert
    write(
        entries_to_cells(entries, index.next_ts() if ts is None else ts),
        per_column="few",
    )
    return index


def audit_index(source: CellTable, columns: Columns, index: CellTable) -> DataFrame:
    """Return the diff from a stored index to a full rebuild, which is empty if they match."""
    return diff_indexes(
        cells_to_entries(index.read()),
        build_index_entries(source.read(), columns, "skip"),
    )


def repair(
    source: CellTable, columns: Columns, index: CellTable, ts: int | None = None
) -> DataFrame:
    """Apply and return the ``audit_index`` changes, timestamped with ``ts`` or the current time."""
    changes = checkpoint_sized(audit_index(source, columns, index))
    if changes.rows:
        entries = changes.frame.select(
            "index_key", F.col("new_source_key").alias("source_key")
        )
        index.apply_changes(
            entries_to_cells(entries, index.next_ts() if ts is None else ts)
        )
    return changes.frame


def archive_rows(
    source: CellTable,
    archive: CellTable,
    cutoff_ts: int,
    indexes: Mapping[str, CellTable],
    ts: int | None = None,
) -> None:
    """Move rows last updated before ``cutoff_ts``, with all their versions, to an archive table.

    ``indexes`` maps column lists to the source's index tables, which are repaired afterwards.
    Rows are deleted from the source only after archiving, so a rerun completes an interrupted job.
    """
    cells = source.read()
    latest_ts_by_row = cells.groupBy("row_key").agg(F.max("ts").alias("ts"))
    inactive_keys = checkpoint_sized(
        filter_time_range(latest_ts_by_row, end=cutoff_ts).select("row_key")
    )
    archive.create_if_absent(cells.schema.toDDL())
    if archive.max_versions() < source.max_versions():
        raise ValueError(f"{archive.name} keeps fewer versions than {source.name}")
    if inactive_keys.rows:
        archive.upsert(
            lookup_join(cells, inactive_keys, ["row_key"], "left_semi"),
            per_column="few",
        )
        source.delete_rows(inactive_keys)
    for columns, index in indexes.items():
        repair(source, columns, index, ts)
