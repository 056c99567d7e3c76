"""Queries that normalise source data, either per source or as full collection runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewell.analytics.revisions import merge_downloads
from tidewell.operators.profiles import sort_by_date_desc
from tidewell.operators.reshape import combine_sources, union_tables
from tidewell.plans.collection import (
    CATALOG,
    WORKBOOK_COLLECTORS,
    CollectionRun,
    summarize_entries,
    run_collection,
)
from tidewell.plans.loading import insist_on_success, run_combine, run_load
from tidewell.queries.settings import AS_OF, RUN_STAMP, RAW_SOURCES_INPUT
from tidewell.session import work_folder
from tidewell.sources import farm
from tidewell.sources.catalog import unknown_source_entries
from tidewell.sources.collected import CollectionResult
from tidewell.sources.names import parse_sources
from tidewell.sources.tables import read_table
from tidewell.sources.validation import validate_table
from tidewell.sources.volume import FIRST_MONTH
from tidewell.sources.workbooks import Workbooks
from tidewell.storage.warehouse import Warehouse


def _run(
    spark: SparkSession, folder: str, as_of: date = AS_OF, **choices
) -> CollectionRun:
    return CollectionRun(
        spark, folder, work_folder(spark, "collection"), as_of, RUN_STAMP, **choices
    )


def _report_problems_and_get_rows(
    run: CollectionRun, source: str, result: CollectionResult | None = None
) -> DataFrame:
    """Save and log a source's invalid inputs, then return its rows."""
    result = result or run.collect(source)
    run.report(source, result.problems)
    return result.rows


def econ_series_collect(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Collect each economic series in the catalog from its start date through the as-of date."""
    return _report_problems_and_get_rows(_run(spark, folder, as_of), "fred")


def energy_series_collect(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Collect each energy series in the catalog from its start date through the as-of date."""
    return _report_problems_and_get_rows(_run(spark, folder, as_of), "eia")


def price_bars_collect(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Collect daily bars for each market symbol in the catalog from its start date through the as-of date."""
    return _report_problems_and_get_rows(_run(spark, folder, as_of), "yahoo")


def rig_counts_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Collect all rig-count workbooks in long format."""
    return _report_problems_and_get_rows(_run(spark, folder), "baker")


def margin_statistics_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Collect month-end rows from all margin-statistics workbooks."""
    return _report_problems_and_get_rows(_run(spark, folder), "finra")


def index_earnings_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Collect both sheets of each index-earnings workbook in long format, sorted by date descending."""
    return sort_by_date_desc(
        _report_problems_and_get_rows(_run(spark, folder), "sp500")
    )


def farm_income_collect(
    spark: SparkSession,
    folder: str,
    sheet: str | int = farm.SHEET,
    pattern: str = farm.NET_INCOME_PATTERN,
    symbol: str = farm.NET_INCOME_SYMBOL,
    exclude: str | None = None,
) -> DataFrame:
    """Net farm income from every farm workbook, or another indicator by ``sheet``, ``pattern`` and ``symbol``."""
    result = farm.collect_farm_income(
        Workbooks.read(spark, folder), sheet, pattern, symbol, exclude
    )
    return _report_problems_and_get_rows(_run(spark, folder), farm.SOURCE, result)


def options_volume_collect(
    spark: SparkSession,
    folder: str,
    first_month: date = FIRST_MONTH,
    last_month: date = AS_OF,
) -> DataFrame:
    """Collect daily options and futures volumes from the captured pages for a range of months."""
    return _report_problems_and_get_rows(
        _run(spark, folder, last_month, start=first_month), "occ"
    )


def workbook_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping workbook downloads into one history per series, keeping the latest values."""
    results = _run(spark, folder, sources=list(WORKBOOK_COLLECTORS)).collect_all()
    combined_df = combine_sources(
        {source: result.rows for source, result in results.items()}
    )
    return merge_downloads(combined_df, read_table(spark, folder, "stored_files")).drop(
        "metric"
    )


def unusable_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """List each catalog entry, response, workbook and page that a run would skip, with the reason.

    Entries with an unknown source are listed under ``catalog``.
    """
    run = _run(spark, folder)
    problems = {source: result.problems for source, result in run.collect_all().items()}
    return combine_sources(problems | {CATALOG: unknown_source_entries(run.plan)})


def collected_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result a run records for each source: row count, missing fields and parse failures."""
    results = _run(spark, folder).collect_all()
    return union_tables(
        validate_table(result.parsed, source) for source, result in results.items()
    )


def raw_collection_run(
    spark: SparkSession, folder: str, sources: str | None = None
) -> DataFrame:
    """Write a snapshot of each source and return a summary of the snapshots."""
    return run_collection(_run(spark, folder, sources=parse_sources(sources)))


def collection_selected_sources(
    spark: SparkSession, folder: str, sources: str | None = RAW_SOURCES_INPUT
) -> DataFrame:
    """Collect only the listed sources, and count the catalog entries that succeeded and failed."""
    run = _run(spark, folder, sources=parse_sources(sources))
    return summarize_entries(run, run_collection(run))


def combine_sources_long(spark: SparkSession, folder: str) -> DataFrame:
    """Union all eight sources into one long-format table, write it as a snapshot and read it back."""
    return run_combine(_run(spark, folder))


def collect_and_load_run(
    spark: SparkSession,
    folder: str,
    sources: str = "yahoo,fred,eia",
    start: date = date(1950, 1, 1),
    end: date = AS_OF,
    upload: bool = True,
) -> DataFrame:
    """Collect sources over one date range, load them into a new warehouse and return the resulting counts.

    If a source fails, the others are still loaded, then an error is raised rather than returning an incomplete total.
    """
    run = _run(
        spark, folder, end, sources=parse_sources(sources, strict=True), start=start
    )
    summary_df, failures = run_load(
        run, Warehouse(spark, f"{run.output_folder}/warehouse") if upload else None
    )
    insist_on_success(failures)
    return summary_df
