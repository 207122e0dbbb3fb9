"""Word count jobs that read text files and write to text files or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellworks.functions.columns import PAYLOAD_COLUMN
from cellworks.functions.text import LATIN, TokenRules
from cellworks.functions.values import parse_integer, now_millis, required
from cellworks.operators.counts import counts_to_cells, word_count
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.rows import to_rows_with_any_column
from cellworks.operators.versions import filter_time_range
from cellworks.plans.sizing import ensure_parallelism
from cellworks.sources.tables import CellTable
from cellworks.sources.text import read_lines, write_key_values


def write_word_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dictionary: Dictionary,
    spelling: TokenRules = LATIN,
    decompress: bool = False,
) -> None:
    """Write ``word<TAB>count`` lines sorted by word. Fails if the output path exists."""
    counts = _count_words_in_lines(
        read_lines(spark, input_path, decompress), dictionary, spelling
    )
    write_key_values(counts, "word", "cnt", output_path)


def count_to_table(
    input_path: str,
    table: CellTable,
    dictionary: Dictionary,
    spelling: TokenRules = LATIN,
    ts: int | None = None,
    decompress: bool = False,
) -> None:
    """Overwrite a table with the word counts. If the job fails, the table is left unchanged."""
    lines = read_lines(table.spark, input_path, decompress)
    store_counts(_count_words_in_lines(lines, dictionary, spelling), table, ts)


def store_counts(counts: DataFrame, table: CellTable, ts: int | None = None) -> None:
    """Overwrite a table with ``counts`` as its only column family.

    Cells are timestamped with ``ts``, which defaults to the current time.
    """
    cells = counts_to_cells(counts, now_millis() if ts is None else ts)
    table.replace(
        cells, per_column="one", families={PAYLOAD_COLUMN.family: table.max_versions()}
    )


def increment_counts(counts: DataFrame, table: CellTable, ts: int) -> None:
    """Add ``counts`` to the stored totals, upserting a new version for each affected word.

    ``ts`` identifies the run. Totals build on the versions before it, so retrying the latest run
    is idempotent. Older runs are rejected, as are retries if the table keeps only one version.
    """
    latest_ts = table.newest_ts()
    if latest_ts is not None:
        if ts < latest_ts or (ts == latest_ts and table.max_versions() == 1):
            raise ValueError(f"{table.name} already holds the counts up to {latest_ts}")
        stored_counts = to_rows_with_any_column(
            filter_time_range(table.read(), end=ts), {"text": PAYLOAD_COLUMN}
        ).select(
            F.col("row_key").alias("word"),
            required(parse_integer(F.col("text")), "A stored count is no number").alias(
                "stored"
            ),
        )
        total = F.col("cnt") + F.coalesce("stored", F.lit(0))
        counts = counts.join(stored_counts, "word", "left").select(
            "word", total.alias("cnt")
        )
    table.upsert(counts_to_cells(counts, ts), per_column="one")


def _count_words_in_lines(
    lines: DataFrame, dictionary: Dictionary, spelling: TokenRules
) -> DataFrame:
    return word_count(
        ensure_parallelism(lines.select("line")), "line", dictionary, spelling=spelling
    )
