"""Economic series (``fred``): time series observations, where later fetches revise earlier ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import validate_date_range, time_sort_key
from tidewell.functions.numbers import is_finite, is_present
from tidewell.sources.catalog import select_planned, skipped_entries
from tidewell.sources.collected import CollectionResult

SOURCE = "fred"


def drop_missing_observations(observations: DataFrame) -> DataFrame:
    """``date, series_id, value, fetched_at`` of all pulls, without missing values."""
    return observations.filter(is_present(F.col("value"))).select(
        "date", "series_id", "value", "fetched_at"
    )


def collect_economic_series(
    plan: DataFrame, observations: DataFrame
) -> CollectionResult:
    """Collect each planned series' observations within its date range, across all fetches and without deduplicating."""
    rows = select_planned(
        drop_missing_observations(observations), plan, SOURCE, "series_id"
    )
    return CollectionResult(rows, skipped_entries(plan, SOURCE))


def slice_series(
    df: DataFrame, series_id: str, start: date, end: date, id_col: str = "series_id"
) -> DataFrame:
    """Filter to one series from ``start`` to ``end`` inclusive. Both predicates are pushed down to the Parquet scan."""
    validate_date_range(start, end)
    return df.filter((F.col(id_col) == series_id) & F.col("date").between(start, end))


def newest_pulls(observations: DataFrame) -> DataFrame:
    """Deduplicate by series and date, keeping the ``value`` and ``fetched_at`` of the latest fetch."""
    return observations.groupBy("series_id", "date").agg(
        F.max_by("value", "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    )


def current_points(observations: DataFrame) -> DataFrame:
    """Return ``series_id, date, value`` with the most recently fetched finite value per series and date.

    Each series has at most one output row per calendar day, regardless of refetches and duplicates. This bound makes
    it safe for downstream analytics to sort or collect an entire series in a single task.
    """
    return newest_pulls(observations.filter(is_finite(F.col("value")))).drop(
        "fetched_at"
    )


def latest_monthly_values(observations: DataFrame) -> DataFrame:
    """Return the latest finite ``value`` and its date (``observed_on``) per series and ``month_start``.

    Ties on date go to the latest fetch. Aggregating directly to months avoids shuffling daily observations.
    """
    return (
        observations.filter(is_finite(F.col("value")))
        .withColumn("recency", time_sort_key(F.col("date"), F.col("fetched_at")))
        .groupBy("series_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.max("date").alias("observed_on"),
            F.max_by("value", "recency").alias("value"),
        )
    )
