"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on a usage error."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import reduce
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellworks.functions.columns import (
    BINARY_CELL_SCHEMA,
    TEXT_CELL_SCHEMA,
    ColumnName,
    parse_columns,
)
from cellworks.functions.text import TOKEN_RULES_BY_NAME
from cellworks.jobs import index as index_jobs
from cellworks.jobs import tables as table_jobs
from cellworks.jobs.files import merge_text_files
from cellworks.jobs.outcome import run_job
from cellworks.jobs.word_count import count_to_table, write_word_counts
from cellworks.operators.dictionary import Dictionary
from cellworks.operators.puts import PUT_SCHEMA
from cellworks.operators.rows import read_column
from cellworks.operators.versions import DEFAULT_MAX_VERSIONS
from cellworks.plans.settings import using_defaults
from cellworks.session import build_session
from cellworks.sources import files
from cellworks.sources.datasets import Dataset, write_sorted
from cellworks.sources.dumps import read_dump
from cellworks.sources.filesystem import Location
from cellworks.sources.lexicons import read_lexicon, read_term_list
from cellworks.sources.tables import CellTable
from cellworks.sources.text import WatchedTree, listing_settings, write_lines
from cellworks.streaming.puts import maintain_replica
from cellworks.streaming.runner import StreamRun, stream_parquet
from cellworks.streaming.text import ingest_lines, maintain_word_counts

Command = Callable[[SparkSession, Namespace], None]
REFRESH_SECONDS = 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellworks").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    spark = spark or build_session(f"cellworks {args.name}")
    with using_defaults(spark, listing_settings(spark)):
        return run_job(args.command, spark, args).exit_code


def count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write sorted word<TAB>count lines."""
    dictionary = _load_dictionary(spark, args)
    token_rules = TOKEN_RULES_BY_NAME[args.letters]
    write_word_counts(
        spark, args.input, args.output, dictionary, token_rules, args.decompress
    )


def count_table(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and overwrite a table with the counts."""
    table = CellTable(spark, args.table)
    dictionary = _load_dictionary(spark, args)
    count_to_table(
        args.input,
        table,
        dictionary,
        TOKEN_RULES_BY_NAME[args.letters],
        args.ts,
        args.decompress,
    )


def create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty table restricted to the declared column families, if it does not exist."""
    table = CellTable(spark, args.table, families=args.declaration)
    table.create_if_absent(BINARY_CELL_SCHEMA if args.binary else TEXT_CELL_SCHEMA)


def read(spark: SparkSession, args: Namespace) -> None:
    """Write one column of a table as text, one line per row, sorted by row key."""
    rows = read_column(CellTable(spark, args.table).read(), args.column)
    write_lines(rows.orderBy("row_key"), "line", args.output)


def load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the latest cell versions from raw Parquet or another table."""
    CellTable(spark, args.table, args.max_versions).replace(
        CellTable(spark, args.source).read()
    )


def copy(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table's latest cells, or all versions in a time range, into another table."""
    source = CellTable(spark, args.source)
    target = CellTable(spark, args.target)
    if args.start is None and args.end is None:
        table_jobs.copy_newest(source, target)
    else:
        table_jobs.copy_versions(source, target, args.start, args.end)


def apply_puts(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet log of puts to a table and quarantine the invalid ones."""
    puts = spark.read.schema(PUT_SCHEMA).parquet(args.puts)
    table = CellTable(spark, args.table)
    quarantine = Dataset(spark, args.refused)
    table_jobs.apply_puts(puts, table, quarantine, args.families)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table and print the paths it no longer references."""
    table = CellTable(spark, args.table)
    table.compact()
    for path in table.dataset.unused_paths():
        print(path)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all cell versions of a table to a text dump and verify it."""
    table_jobs.export_and_verify(CellTable(spark, args.table), args.output)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with the cells from a dump."""
    CellTable(spark, args.table, args.max_versions).replace(
        read_dump(spark, args.dump, args.binary)
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Build a secondary index on one or more columns and print its path."""
    on_missing = "skip" if args.skip_incomplete else "error"
    index_table = index_jobs.build_index(
        CellTable(spark, args.table),
        args.columns,
        args.folder,
        on_missing,
        replace=args.replace,
    )
    print(index_table.path)


def repair_index(spark: SparkSession, args: Namespace) -> None:
    """Delete stale index entries and add missing ones."""
    table = CellTable(spark, args.table)
    index_jobs.repair(
        table, args.columns, index_jobs.index_table(table, args.columns, args.folder)
    )


def list_files(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet manifest of all files under a directory."""
    write_sorted(files.list_files(spark, args.root), ["file_path"], args.output)


def copy_files(spark: SparkSession, args: Namespace) -> None:
    """Upload or download a directory tree. Fails if a target file has different content."""
    files.copy_files(spark, args.source, args.target)


def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small text files into one cleaned dataset per top-level directory."""
    merge_text_files(spark, args.root, args.output)


def watch_count(spark: SparkSession, args: Namespace) -> None:
    """Update a word count table as text files arrive in a directory."""
    source = WatchedTree(spark, args.input, args.progress, args.decompress)
    table = CellTable(spark, args.table)
    dictionary = _load_dictionary(spark, args)
    lines = source.lines(args.files_per_batch)
    token_rules = TOKEN_RULES_BY_NAME[args.letters]
    streaming_query = maintain_word_counts(
        lines, dictionary, table, _build_stream_run(args), token_rules
    )
    _refresh_until_terminated(
        source, streaming_query, _build_stream_run(args).interval_seconds(spark)
    )


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Append lines to a Parquet table as text files arrive in a directory."""
    source = WatchedTree(spark, args.input, args.progress, args.decompress)
    streaming_query = ingest_lines(
        source.lines(args.files_per_batch), args.output, _build_stream_run(args)
    )
    _refresh_until_terminated(
        source, streaming_query, _build_stream_run(args).interval_seconds(spark)
    )


def watch_puts(spark: SparkSession, args: Namespace) -> None:
    """Apply puts to a table as Parquet files arrive in a directory."""
    puts = stream_parquet(spark, args.puts, PUT_SCHEMA, args.files_per_batch)
    table = CellTable(spark, args.table)
    quarantine = Dataset(spark, args.refused)
    maintain_replica(
        puts, table, quarantine, args.families, _build_stream_run(args)
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a campus dataset and write the result as Parquet."""
    with Location(spark, args.output).creating() as staging_dir:
        args.query(spark, args.data_dir).write.parquet(str(staging_dir))


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"cellworks.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"cellworks.queries has no {name}") from error


def _refresh_until_terminated(
    source: WatchedTree, streaming_query: StreamingQuery, interval: float | None
) -> None:
    poll_seconds = (
        REFRESH_SECONDS if interval is None else min(max(interval, 1), REFRESH_SECONDS)
    )
    while not streaming_query.awaitTermination(poll_seconds):
        source.refresh()


def _parse_declaration(text: str) -> dict[str, int]:
    items = (item.partition("=") for item in text.split(","))
    return {
        family: int(versions or DEFAULT_MAX_VERSIONS) for family, _, versions in items
    }


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, args.interval)


def _load_dictionary(spark: SparkSession, args: Namespace) -> Dictionary:
    lexicons = [
        *(read_lexicon(spark, path) for path in args.lexicon),
        *(read_term_list(spark, path, "word") for path in args.words),
        *(read_term_list(spark, path, "unit") for path in args.units),
    ]
    return (
        Dictionary(reduce(DataFrame.union, lexicons))
        if lexicons
        else Dictionary.empty(spark)
    )


def _as_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    def convert(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


def _build_parser() -> argparse.ArgumentParser:
    path_options = {"action": "append", "default": [], "metavar": "PATH"}
    flag_options = {"action": "store_true"}
    argument_options = {
        "column": {
            "type": _as_argument_type(ColumnName.parse),
            "help": "family:qualifier",
        },
        "columns": {
            "type": _as_argument_type(parse_columns),
            "help": "family:qualifier,...",
        },
        "query": {
            "type": _as_argument_type(_find_query),
            "help": "such as words.top_words_per_channel",
        },
        "declaration": {
            "type": _as_argument_type(_parse_declaration),
            "help": "family=versions,...",
        },
        "progress": {"help": "shared folder from which a restarted job resumes"},
        "--lexicon": {**path_options, "help": "Parquet table of term and kind"},
        "--words": {**path_options, "help": "text file with one word per line"},
        "--units": {**path_options, "help": "text file with one measure word per line"},
        "--letters": {"choices": TOKEN_RULES_BY_NAME, "default": "latin"},
        "--decompress": {
            **flag_options,
            "help": "unpack files with endings such as .gz",
        },
        "--ts": {"type": int, "help": "stamp in epoch milliseconds; default: now"},
        "--start": {"type": int, "help": "first timestamp to copy"},
        "--end": {"type": int, "help": "first timestamp not to copy"},
        "--max-versions": {"type": int, "default": DEFAULT_MAX_VERSIONS},
        "--binary": {**flag_options, "help": "keys and values are bytes"},
        "--families": {
            "type": lambda text: text.split(","),
            "help": "a,b; default: as declared",
        },
        "--folder": {"help": "where the index table lies; default: beside the table"},
        "--skip-incomplete": {
            **flag_options,
            "help": "skip rows that lack one of the columns",
        },
        "--replace": {**flag_options, "help": "drop the entries of former values"},
        "--interval": {"help": 'such as "1 minute"; default: catch up and end'},
        "--files-per-batch": {"type": int},
    }
    tokenizer_args = "--lexicon --words --units --letters --decompress"
    stream_args = "progress --interval --files-per-batch"
    arguments_by_command: dict[Command, str] = {
        count: f"input output {tokenizer_args}",
        count_table: f"input table --ts {tokenizer_args}",
        create: "table declaration --binary",
        read: "table column output",
        load: "source table --max-versions",
        copy: "source target --start --end",
        apply_puts: "puts table refused --families",
        compact: "table",
        export: "table output",
        restore: "dump table --binary --max-versions",
        index: "table columns --folder --skip-incomplete --replace",
        repair_index: "table columns --folder",
        list_files: "root output",
        copy_files: "source target",
        merge_files: "root output",
        watch_count: f"input table {stream_args} {tokenizer_args}",
        watch_files: f"input output {stream_args} --decompress",
        watch_puts: f"puts table refused --families {stream_args}",
        query: "query data_dir output",
    }
    parser = argparse.ArgumentParser(prog="cellworks", description=__doc__)
    parser.add_argument(
        "--verbose", **flag_options, help="log the traceback of a failure"
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for command, arguments in arguments_by_command.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **argument_options.get(argument, {}))
    return parser
