"""Jobs that copy, load, update and export wide-column tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellworks.functions.columns import CELL_FIELDS
from cellworks.functions.values import now_millis
from cellworks.operators.profile import find_unmatched_cells
from cellworks.operators.puts import valid_puts_to_cells, rejection_reason, refused_puts
from cellworks.operators.rows import Fields, sample_rows, to_cells
from cellworks.operators.sketches import KeyBloomFilter
from cellworks.operators.versions import filter_time_range, latest_cells
from cellworks.sources.datasets import Dataset, write_sorted
from cellworks.sources.dumps import read_dump, write_dump
from cellworks.sources.tables import CellTable


def copy_newest(source: CellTable, target: CellTable) -> None:
    """Upsert the latest version of each source cell into the target, preserving its timestamp.

    Other target cells are retained, so a newer version in the target stays visible. An
    interrupted copy leaves the target unchanged and is safe to rerun.
    """
    target.upsert(source.read_latest(), per_column="one")


def copy_versions(
    source: CellTable,
    target: CellTable,
    start: int | None = None,
    end: int | None = None,
) -> None:
    """Upsert all source versions with ``start <= ts < end`` to incrementally sync the target."""
    per_column = "few" if source.exists() else "many"
    target.upsert(filter_time_range(source.read(), start, end), per_column)


def restore_as_of(source: CellTable, target: CellTable, as_of: int) -> None:
    """Overwrite the target with a point-in-time snapshot of the source just before ``as_of``."""
    target.replace(
        latest_cells(filter_time_range(source.read(), end=as_of)), per_column="one"
    )


def load_records(
    records: DataFrame,
    target: CellTable,
    key_col: str,
    fields: Fields,
    updated_at_col: str | None = None,
    ts: int | None = None,
) -> None:
    """Convert keyed records to cells and overwrite the target table with them.

    Cell timestamps come from ``updated_at_col``, falling back to ``ts`` and then the current time.
    """
    cell_ts = F.lit(now_millis() if ts is None else ts)
    if updated_at_col:
        cell_ts = F.coalesce(F.unix_millis(updated_at_col), cell_ts)
    target.replace(to_cells(records, key_col, fields, cell_ts))


def apply_puts(
    puts: DataFrame,
    table: CellTable,
    quarantine: Dataset,
    families: Collection[str] | None = None,
) -> None:
    """Apply valid puts to a table and write each invalid put in full to ``quarantine``.

    Both writes are idempotent, so a failed job is safe to rerun.
    """
    families = get_allowed_families(table, families)
    quarantine_invalid_puts(puts, quarantine, families)
    table.upsert_logged(valid_puts_to_cells(puts, families))


def get_allowed_families(
    table: CellTable, allowed: Collection[str] | None
) -> Collection[str]:
    """Return the column families permitted by both the table's declaration and the caller."""
    declared = table.families()
    if declared is None and allowed is None:
        raise ValueError(f"{table.name} declares no families, so name those to accept")
    return [
        family for family in declared or allowed if allowed is None or family in allowed
    ]


def quarantine_invalid_puts(
    puts: DataFrame, quarantine: Dataset, families: Collection[str]
) -> None:
    """Append invalid puts to ``quarantine``, skipping any ``put_id`` it already contains."""
    invalid_puts = refused_puts(puts, families)
    if quarantine.manifest():
        if puts.where(rejection_reason(families).isNotNull()).isEmpty():
            return
        invalid_puts = invalid_puts.join(
            quarantine.read().select("put_id"), "put_id", "left_anti"
        )
    quarantine.append(invalid_puts)


def write_sample(
    source: CellTable, path: str, fraction: float, seed: int = 0
) -> CellTable:
    """Write the deduplicated cells of a deterministic row sample as a new table of raw cells."""
    cells = sample_rows(source.read(), fraction, seed).distinct()
    write_sorted(cells, CELL_FIELDS, path)
    return CellTable(source.spark, path, schema=cells.schema.toDDL())


def export_and_verify(source: CellTable, path: str) -> None:
    """Export a table to a text dump, read it back and raise if the cells differ."""
    cells = source.read()
    write_dump(cells, path)
    binary_cells = cells.withColumns(
        {name: F.col(name).cast("binary") for name in ("row_key", "value")}
    )
    if not find_unmatched_cells(binary_cells, read_dump(source.spark, path)).isEmpty():
        raise RuntimeError(f"The dump at {path} does not restore {source.name}")


def store_key_filter(table: CellTable, dataset: Dataset) -> None:
    """Overwrite ``dataset`` with a Bloom filter of a table's row keys, using two bytes per key."""
    key_filter = KeyBloomFilter.build(table.read(), "row_key")
    dataset.replace(key_filter.blocks, block_count=key_filter.block_count)


def load_key_filter(dataset: Dataset) -> KeyBloomFilter:
    """Load the Bloom filter written by ``store_key_filter``."""
    return KeyBloomFilter(dataset.read(), dataset.manifest().settings["block_count"])
