"""Resampling and summary statistics for economic series.

These functions take current points or monthly values, with one row per series and date or month. No window partition
therefore has more than one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.dates import (
    add_business_days,
    month_index,
    month_starts,
    previous_month_start,
    quarter_ends,
)

DAYS_PER_YEAR = 365.25


def forward_fill_month_ends(monthly_values: DataFrame, last_month: date) -> DataFrame:
    """Forward-fill each series to every month end, from its first month through the month of ``last_month``."""
    next_month_start = F.lead("month_start").over(
        Window.partitionBy("series_id").orderBy("month_start")
    )
    return (
        monthly_values.withColumn(
            "holds_until", F.least(F.date_sub(next_month_start, 1), F.lit(last_month))
        )
        .withColumn(
            "month", F.explode(month_starts(F.col("month_start"), F.col("holds_until")))
        )
        .select(
            "series_id", F.last_day("month").alias("month_end"), "observed_on", "value"
        )
    )


def resample_quarterly(points: DataFrame) -> DataFrame:
    """Resample each series to all four quarters of every year with data; empty quarters have null values."""

    def aggregate_quarter(quarter: int) -> Column:
        day, value = (
            F.when(F.col("quarter") == quarter, F.col(name))
            for name in ("date", "value")
        )
        return F.struct(
            F.count(day).alias("points"),
            F.max_by(value, day).alias("end_value"),
            F.min(value).alias("low_value"),
            F.max(value).alias("high_value"),
        )

    return (
        points.withColumn("quarter", F.quarter("date"))
        .groupBy("series_id", F.year("date").alias("year"))
        .agg(F.array(*map(aggregate_quarter, (1, 2, 3, 4))).alias("summary"))
        .withColumn("quarter_end", quarter_ends(F.col("year")))
        .select("series_id", F.inline(F.arrays_zip("quarter_end", "summary")))
        .select("series_id", "quarter_end", "summary.*")
    )


def compute_yoy_change(monthly_values: DataFrame) -> DataFrame:
    """Compute the year-over-year change as a percentage of the absolute value exactly twelve months earlier."""
    yoy_window = (
        Window.partitionBy("series_id")
        .orderBy(month_index(F.col("month_start")))
        .rangeBetween(-12, -12)
    )
    return (
        monthly_values.select("series_id", "month_start", "value")
        .withColumn("year_ago_value", F.max("value").over(yoy_window))
        .withColumn(
            "change_pct",
            F.expr("try_divide(100 * (value - year_ago_value), abs(year_ago_value))"),
        )
    )


def summarize_recent(points: DataFrame, as_of: date) -> DataFrame:
    """Compute count, min, max and mean for the previous calendar month and the 1 and 3 months ending at ``as_of``."""
    as_of_date, day = F.lit(as_of), F.col("date")
    periods = {
        "previous_month": (
            previous_month_start(as_of_date),
            F.last_day(previous_month_start(as_of_date)),
        ),
        "last_1_month": (F.add_months(as_of_date, -1), as_of_date),
        "last_3_months": (F.add_months(as_of_date, -3), as_of_date),
    }
    matching_periods = F.array(
        *(F.when(day.between(*bounds), name) for name, bounds in periods.items())
    )
    return (
        points.filter(day.between(*periods["last_3_months"]))
        .withColumn("period", F.explode(matching_periods))
        .filter("period is not null")
        .groupBy("series_id", "period")
        .agg(
            F.count("*").alias("points"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def flag_stale(points: DataFrame, as_of: date, gap_multiplier: int = 3) -> DataFrame:
    """Flag series whose latest point is older than ``gap_multiplier`` times their lower median gap between dates."""
    prev_date = F.lag("date").over(Window.partitionBy("series_id").orderBy("date"))
    return (
        points.filter(F.col("date") <= as_of)
        .withColumn("gap", F.datediff("date", prev_date))
        .groupBy("series_id")
        .agg(
            F.max("date").alias("last_date"),
            F.datediff(F.lit(as_of), F.max("date")).alias("age_days"),
            F.expr(
                "int(percentile_disc(0.5) within group (order by gap)) as usual_gap_days"
            ),
        )
        .withColumn(
            "is_stale", F.col("age_days") > F.col("usual_gap_days") * gap_multiplier
        )
    )


def fit_trends(points: DataFrame, as_of: date, min_points: int = 12) -> DataFrame:
    """Fit an ordinary least squares trend line to each non-constant series with at least ``min_points`` points."""
    years = F.datediff("date", F.lit(as_of)) / DAYS_PER_YEAR
    slope = F.regr_slope("value", years)
    return (
        points.filter(F.col("date") <= as_of)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("points"),
            slope.alias("slope_per_year"),
            (F.avg("value") + slope * (F.max(years) - F.avg(years))).alias(
                "fitted_last"
            ),
            F.regr_r2("value", years).alias("r_squared"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("points") >= min_points))
        .drop("varies")
    )


def add_business_day_offsets(
    observations: DataFrame, offsets: tuple[int, ...] = (0, 1, 10)
) -> DataFrame:
    """Return each distinct series and date with ``plus_<n>`` columns for the date ``n`` business days later."""
    offset_columns = {
        f"plus_{days}": add_business_days(F.col("date"), days) for days in offsets
    }
    return (
        observations.select("series_id", "date").distinct().withColumns(offset_columns)
    )
