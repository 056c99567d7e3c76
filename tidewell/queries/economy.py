"""Queries over economic series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics import series
from tidewell.analytics.factors import (
    MAX_Z_SCORE,
    MIN_CHANGES,
    fit_factors,
    monthly_scores,
)
from tidewell.analytics.forecasts import MAX_SCALED_CHANGE, backtest
from tidewell.analytics.outliers import clip_outliers
from tidewell.analytics.renames import group_renamed_series
from tidewell.plans.probe import probe_series
from tidewell.queries.settings import AS_OF, POLICY_RATE
from tidewell.sources.economic import (
    current_points,
    latest_monthly_values,
    slice_series,
    drop_missing_observations,
)
from tidewell.sources.tables import read_table


def _read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "econ_observations")


def _read_current_points(spark: SparkSession, folder: str) -> DataFrame:
    return current_points(_read_observations(spark, folder))


def series_slice(
    spark: SparkSession,
    folder: str,
    series_id: str = POLICY_RATE,
    start: date = date(2015, 1, 1),
    end: date = date(2025, 5, 30),
) -> DataFrame:
    """Return one series' observations between two dates, across all fetches."""
    return slice_series(
        drop_missing_observations(_read_observations(spark, folder)),
        series_id,
        start,
        end,
    )


def series_probe(
    spark: SparkSession,
    folder: str,
    source: str = "fred",
    symbol: str = POLICY_RATE,
    days: int = 30,
    as_of: date = AS_OF,
) -> DataFrame:
    """Spot-check one series: return the row count, date range and first rows of the last ``days`` days."""
    return probe_series(spark, folder, source, symbol, as_of, days)


def business_day_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset each observation date by 0, 1 and 10 business days."""
    return series.add_business_day_offsets(_read_observations(spark, folder))


def trailing_month_summary(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate each series over the previous calendar month and the trailing one and three months."""
    return series.summarize_recent(_read_current_points(spark, folder), as_of)


def stale_series(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each series' median gap between observations and flag stale series."""
    return series.flag_stale(_read_current_points(spark, folder), as_of)


def month_end_panel(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Resample series of any frequency to month ends, forward-filling the last value."""
    as_of_df = _read_observations(spark, folder).filter(F.col("date") <= as_of)
    return series.forward_fill_month_ends(latest_monthly_values(as_of_df), as_of)


def quarter_end_values(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to calendar quarters."""
    return series.resample_quarterly(_read_current_points(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' change from the same month a year earlier."""
    return series.compute_yoy_change(
        latest_monthly_values(_read_observations(spark, folder))
    )


def series_trend_fit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a linear time trend to each series."""
    return series.fit_trends(_read_current_points(spark, folder), as_of)


def outlier_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers, such as unit errors, using iterative sigma clipping."""
    return clip_outliers(_read_current_points(spark, folder))


def renamed_series_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group series that contain the same data under different IDs."""
    return group_renamed_series(_read_current_points(spark, folder))


def monthly_forecast_backtest(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2024, 7, 1),
    last_month: date = date(2025, 6, 1),
    max_step: float = MAX_SCALED_CHANGE,
) -> DataFrame:
    """Backtest one-month-ahead forecasts against actuals over a holdout period (one year by default)."""
    return backtest(
        _read_current_points(spark, folder), first_month, last_month, max_step
    )


def common_macro_factors(
    spark: SparkSession,
    folder: str,
    count: int = 3,
    min_changes: int = MIN_CHANGES,
    max_score: float = MAX_Z_SCORE,
) -> DataFrame:
    """Fit common monthly factors and each series' loadings. Loadings are null for series with too little history."""
    scores = monthly_scores(
        latest_monthly_values(_read_observations(spark, folder)), min_changes, max_score
    )
    return fit_factors(scores, count).as_table()
