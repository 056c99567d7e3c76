"""Queries over the symbol catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewell.analytics.entries import compute_entry_outcomes, find_symbols_without_data
from tidewell.analytics.lake import reconcile_catalog
from tidewell.plans.loading import as_long
from tidewell.queries.settings import AS_OF
from tidewell.sources import catalog
from tidewell.sources.economic import drop_missing_observations
from tidewell.sources.prices import standardize_bars
from tidewell.sources.tables import read_table, table_path


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_catalog(
        spark, table_path(folder, catalog.TABLE), allow_empty=True
    )


def catalog_prepare(
    spark: SparkSession, folder: str, source: str | None = None
) -> DataFrame:
    """Prepare catalog entries for fetching by filling in default start dates and normalising date formats."""
    return catalog.prepare_catalog(_read_catalog(spark, folder), source)


def fetch_plan(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the planned request for each symbol-driven entry, or the reason it cannot be fetched."""
    return catalog.plan_fetches(_read_catalog(spark, folder), as_of).drop("entry")


def catalog_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entry count per source, the total entry count and the catalog's date columns."""
    return catalog.count_entries(_read_catalog(spark, folder))


def catalog_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's date range, flagging unparseable or reversed ranges."""
    return catalog.check_ranges(_read_catalog(spark, folder))


def series_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected observation dates for each catalog symbol."""
    return catalog.expand_calendars(_read_catalog(spark, folder))


def series_without_data(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find economic and market series in the catalog that returned no valid data."""
    data_by_source = {
        "fred": as_long(
            drop_missing_observations(read_table(spark, folder, "econ_observations"))
        ),
        "yahoo": standardize_bars(read_table(spark, folder, "price_bars")),
    }
    return find_symbols_without_data(
        compute_entry_outcomes(fetch_plan(spark, folder, as_of), data_by_source, as_of)
    )


def catalog_lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each symbol is in the catalog, the lake or both, along with its stored date range."""
    return reconcile_catalog(
        catalog.with_standard_columns(_read_catalog(spark, folder)),
        read_table(spark, folder, "snapshot_rows"),
    )
