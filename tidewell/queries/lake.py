"""Queries over the snapshot rows that previous runs wrote to the lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewell.analytics import lake, revisions
from tidewell.operators import profiles
from tidewell.sources.names import filter_sources
from tidewell.sources.tables import read_table


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_rows")


def series_coverage(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Return the date range and row count for each symbol."""
    return lake.compute_coverage(_rows(spark, folder), symbol)


def symbols_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct symbols per source, ordered by source."""
    return lake.count_by_source(_rows(spark, folder)).orderBy("source")


def latest_value_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date and value for each symbol, ordered by symbol."""
    return lake.get_latest_values(_rows(spark, folder)).orderBy("symbol")


def distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    """List the symbols in the lake and their metrics."""
    return lake.list_series(_rows(spark, folder))


def newest_rows_preview(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` rows for each source."""
    return lake.get_latest_rows(_rows(spark, folder), count)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values per source and column."""
    return profiles.null_profile(
        _rows(spark, folder).drop("snapshot_at"), by=["source"]
    )


def metric_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, sum, mean and range of values per source and metric."""
    return profiles.value_statistics(_rows(spark, folder), ["source", "metric"])


def monthly_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per source and calendar month."""
    return profiles.monthly_counts(_rows(spark, folder), ["source"])


def approx_symbols_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct symbol count per source and month."""
    return lake.estimate_monthly_symbols(_rows(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each series' median and lower and upper quantiles, as bounds for validating new data."""
    return lake.estimate_quantiles(_rows(spark, folder))


def latest_snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of each source."""
    return revisions.latest_snapshots(_rows(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observations added, removed or revised between each source's two latest snapshots."""
    return revisions.diff_snapshots(_rows(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each observation with its validity period."""
    return revisions.value_versions(_rows(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys within a snapshot, distinguishing exact duplicates from conflicting values."""
    return revisions.duplicate_points(_rows(spark, folder))


def lake_as_known_at(
    spark: SparkSession, folder: str, moment: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Return a point-in-time view of the lake, excluding later revisions to avoid look-ahead bias in backtests."""
    return revisions.known_at(_rows(spark, folder), moment)


def source_date_bounds(
    spark: SparkSession, folder: str, sources: str | None = None
) -> DataFrame:
    """Return the row count and date range per source, optionally filtered to the comma-separated ``sources``."""
    return profiles.date_bounds(
        filter_sources(_rows(spark, folder), sources), ["source"]
    )
