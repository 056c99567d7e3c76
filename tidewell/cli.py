"""Command-line interface with one subcommand per job. Only this module reads the system clock, for default dates."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewell.functions.dates import format_snapshot_id
from tidewell.plans.collection import CollectionRun, summarize_entries, run_collection
from tidewell.plans.export import export_months
from tidewell.plans.ingestion import ingest_folder
from tidewell.plans.loading import (
    JobFailed,
    insist_on_success,
    read_lake,
    run_load,
    upload_combined,
    upload_file,
)
from tidewell.plans.merging import (
    upsert_points,
    open_point_table,
    get_latest_fetched_points,
)
from tidewell.plans.months import refresh_months
from tidewell.plans.probe import probe_series
from tidewell.plans.refining import refine_lake
from tidewell.queries.index import all_queries
from tidewell.session import build_session
from tidewell.sources.files import WORKBOOK_ENDINGS
from tidewell.sources.names import ALL_SOURCES, parse_sources
from tidewell.sources.raw_folder import RawFolder
from tidewell.sources.tables import read_table, stream_table, table_path
from tidewell.sources.volume import FIRST_MONTH
from tidewell.sources.workbook_files import decode_workbooks
from tidewell.storage.warehouse import FACT_TABLE, SYMBOL_SUMMARY, Warehouse
from tidewell.streaming import arrivals, monitor, upserts

log = logging.getLogger(__name__)

# Console output is limited to this many rows; commands with potentially larger results can save them in full.
MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _cast_settings(query: Callable, settings: dict[str, str]) -> dict[str, object]:
    """Cast each setting to the annotated type of the matching query parameter."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in parameters}
    if unknown := settings.keys() - types.keys():
        raise ValueError(
            f"Unknown settings: {', '.join(sorted(unknown))}. There are: {', '.join(types) or 'none'}"
        )
    return {
        name: _cast_value(text, typing.get_args(types[name]) or [types[name]])
        for name, text in settings.items()
    }


def _cast_value(text: str, allowed_types: Sequence[type]) -> object:
    if bool in allowed_types:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text.lower() == "true"
    target_type = int if int in allowed_types and text.isdecimal() else allowed_types[0]
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save one snapshot per source and report."""
    sources = parse_sources(args.sources)
    run = CollectionRun(
        spark,
        args.input,
        args.output,
        args.as_of,
        args.stamp,
        sources,
        catalog_path=args.catalog,
    )
    summary = run_collection(run)
    _show(summary)
    _show(summarize_entries(run, summary))
    insist_on_success(
        [row.source for row in summary.filter("status = 'failed'").collect()]
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect sources over one date range, combine them and, given a warehouse, upload them."""
    sources = parse_sources(args.sources, strict=True)
    run = CollectionRun(
        spark,
        args.input,
        args.output,
        args.as_of,
        args.stamp,
        sources,
        args.start,
        args.catalog,
    )
    summary, failures = run_load(
        run, Warehouse(spark, args.upload_to) if args.upload_to else None
    )
    _show(summary)
    insist_on_success(failures)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine the CSV and workbook files in INPUT/<source>/, report on them and, given a warehouse, upload them."""
    warehouse = Warehouse(spark, args.upload_to) if args.upload_to else None
    ingest_folder(
        spark, args.input, args.output, args.stamp, warehouse, args.date_format
    )


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append saved long rows to a warehouse table: a Parquet FILE, or else the lake's latest combined snapshot."""
    warehouse = Warehouse(spark, args.warehouse, args.table)
    if args.file:
        uploaded = upload_file(
            spark, args.file, warehouse, format_snapshot_id(args.stamp)
        )
    else:
        uploaded = upload_combined(spark, args.lake, warehouse)
    if not uploaded:
        raise JobFailed("Nothing was uploaded")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the landed economic observations into a table of current values."""
    latest_points = get_latest_fetched_points(
        read_table(spark, args.input, "econ_observations")
    )
    _show(
        upsert_points(open_point_table(spark, args.output), latest_points)
        .groupBy("action")
        .count()
    )


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the clean layer and the feature layer from the lake."""
    refine_lake(
        read_lake(spark, args.lake),
        args.clean,
        args.features,
        args.average_points,
        args.smoothing_points,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the newest snapshots as plain files OUTPUT/<source>/<year>/<year>_<month>.csv."""
    print(
        f"Exported {len(export_months(read_lake(spark, args.lake), args.output, args.sources))} files"
    )


def _refresh_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the months of volume data that have a newer capture."""
    pages = read_table(spark, args.input, "volume_pages")
    months = refresh_months(
        pages, args.output, args.as_of, args.first_month, args.stamp
    )
    print(f"Refreshed {len(months)} months")


def _decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn INPUT/<source>/ into new tables of stored files, sheets, cells and unreadable workbooks."""
    raw_folder = RawFolder(spark, args.input)
    files, (sheets, cells) = decode_workbooks(raw_folder.contents(WORKBOOK_ENDINGS))
    unreadable = files.filter("problem is not null")
    tables = {
        "stored_files": raw_folder.listing(),
        "workbook_sheets": sheets,
        "sheet_cells": cells,
    }
    for name, df in (tables | {"unreadable_workbooks": unreadable}).items():
        df.write.parquet(table_path(args.output, name))
    print(
        f"{unreadable.count()} unreadable workbooks are listed in {table_path(args.output, 'unreadable_workbooks')}"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a landed table and keep its output current; a restart resumes."""
    stream_df = stream_table(spark, args.input, args.landed)
    if args.landed == "landed_csv":
        query = arrivals.ingest_files(stream_df, args.output, args.every)
    elif args.landed == "stored_files":
        query = arrivals.register_workbooks(
            stream_df, args.input, args.output, args.every
        )
    elif args.landed == "volume_pages":
        query = upserts.stream_monthly_volumes(
            stream_df, args.output, date.max, every=args.every
        )
    elif args.landed == "econ_observations":
        query = upserts.upsert_observations(stream_df, args.output, args.every)
    else:
        query = monitor.monitor_requests(stream_df, args.output, args.every)
    query.awaitTermination()


def _probe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the count, range and first rows of one series' last days."""
    _show(
        probe_series(spark, args.input, args.source, args.symbol, args.as_of, args.days)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query; show its first rows, or save them all as Parquet."""
    query = all_queries()[args.name]
    result = query(spark, args.input, **_cast_settings(query, dict(args.set)))
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        _show(result)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over a warehouse's tables, facts and symbols; show its first rows, and perhaps save them all."""
    _show(
        Warehouse(spark, args.warehouse).answer(
            args.statement, dict(args.set), args.save_to
        )
    )


def _parser() -> argparse.ArgumentParser:
    argument_specs = {
        "--input": {"required": True, "help": "folder of landed inputs"},
        "--output": {"required": True, "help": "folder to write to"},
        "--sources": {
            "help": f"comma-separated, from {', '.join(ALL_SOURCES)} (default: all)"
        },
        "--catalog": {"help": "catalog as CSV or Parquet (default: the landed table)"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "last date (default: today)",
        },
        "--start": {
            "type": date.fromisoformat,
            "help": "first date (default: each catalog entry's own)",
        },
        "--stamp": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "repeat it to resume a run",
        },
        "--first-month": {
            "type": date.fromisoformat,
            "default": FIRST_MONTH,
            "help": "any day of the first month",
        },
        "--upload-to": {
            "metavar": "WAREHOUSE",
            "help": "warehouse folder (default: no upload)",
        },
        "--warehouse": {"required": True, "help": "warehouse folder"},
        "--table": {"default": FACT_TABLE, "help": "name of the fact table"},
        "--lake": {
            "default": ".",
            "help": "output folder of earlier runs (default: the current folder)",
        },
        "--clean": {"required": True, "help": "folder of the clean layer"},
        "--features": {"required": True, "help": "folder of the feature layer"},
        "--average-points": {
            "type": int,
            "default": 12,
            "help": "length of the moving average",
        },
        "--smoothing-points": {
            "type": int,
            "default": 13,
            "help": "odd length of the smoothing window",
        },
        "--date-format": {
            "action": "append",
            "default": [],
            "help": "a further format, such as 'MMM d, yyyy'",
        },
        "--set": {
            "action": "append",
            "default": [],
            "type": _parse_setting,
            "metavar": "NAME=VALUE",
            "help": "a parameter",
        },
        "--every": {
            "help": "keep running, with a batch at this interval, such as '1 minute'"
        },
        "--days": {"type": int, "default": 30, "help": "how far to look back"},
        "--save-to": {"help": "new folder for the whole result"},
        "file": {"nargs": "?", "metavar": "FILE"},
        "statement": {
            "nargs": "?",
            "default": SYMBOL_SUMMARY,
            "help": "default: each symbol from :start to :end",
        },
        "landed": {
            "choices": [
                "landed_csv",
                "stored_files",
                "volume_pages",
                "econ_observations",
                "fetch_log",
            ]
        },
        "source": {"choices": ALL_SOURCES, "type": str.lower},
        "name": {
            "choices": all_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="tidewell", description="A lake of economic and market time series."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *argument_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs.get(argument, {}))

    run_options = ("--input", "--output", "--as-of", "--stamp")
    add_command("collect", _collect, *run_options, "--sources", "--catalog")
    add_command(
        "load", _load, *run_options, "--sources", "--catalog", "--start", "--upload-to"
    )
    add_command(
        "ingest",
        _ingest,
        "--input",
        "--output",
        "--stamp",
        "--upload-to",
        "--date-format",
    )
    add_command(
        "upload", _upload, "file", "--lake", "--warehouse", "--table", "--stamp"
    )
    add_command("merge", _merge, "--input", "--output")
    add_command(
        "refine",
        _refine,
        "--lake",
        "--clean",
        "--features",
        "--average-points",
        "--smoothing-points",
    )
    add_command("export", _export, "--lake", "--output", "--sources")
    add_command("refresh-months", _refresh_months, *run_options, "--first-month")
    add_command("decode", _decode, "--input", "--output")
    add_command("stream", _stream, "landed", "--input", "--output", "--every")
    add_command("probe", _probe, "source", "symbol", "--input", "--days", "--as-of")
    add_command("query", _query, "name", "--input", "--set", "--save-to")
    add_command("sql", _sql, "statement", "--warehouse", "--set", "--save-to")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if validation or any part of the job failed, otherwise 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidewell").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException, JobFailed) as error:
        log.error("%s", error)
        return 1
    return 0
