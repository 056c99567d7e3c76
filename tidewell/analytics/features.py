"""Differences, moving averages and smoothing for time series with one observation per date."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.analytics.lake import SERIES_KEY


def make_feature_transform(
    average_points: int = 12, smoothing_points: int = 13
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``change``, ``moving_average`` and ``smoothed``, treating points as evenly spaced.

    The moving average uses a trailing window that includes the current row, and is null until the window is full.
    ``smoothed`` is a Savitzky-Golay filter: a least-squares quadratic fit over a centred window, or over the first or
    last full window near the edges. It is null for series shorter than that window. All windows share one shuffle, and
    a series has at most one row per day.
    """
    if average_points < 1 or smoothing_points < 3 or smoothing_points % 2 == 0:
        raise ValueError(
            "An average needs at least 1 point, and smoothing an odd number of at least 3"
        )
    offsets = range(-(smoothing_points // 2), smoothing_points // 2 + 1)
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number, value = F.col("place"), F.col("value")

    # The quadratic's coefficients are fixed weighted sums over the window, and null where it extends past the series.
    weights = np.linalg.pinv(np.vander(offsets, 3, increasing=True)).tolist()
    shifted_cols = {
        f"near_{i}": F.lead(value, offset).over(date_window)
        for i, offset in enumerate(offsets)
    }
    intercept, slope, quadratic_coef = (
        sum(weight * F.col(name) for weight, name in zip(row, shifted_cols))
        for row in weights
    )
    fit = F.struct(
        row_number.alias("centre"),
        intercept.alias("level"),
        slope.alias("slope"),
        quadratic_coef.alias("bend"),
    )
    first_fit, last_fit = (
        agg_func("fit", ignorenulls=True).over(unbounded_window)
        for agg_func in (F.first, F.last)
    )
    nearest_fit = F.coalesce(
        "fit", F.when(row_number <= offsets[-1], first_fit).otherwise(last_fit)
    )
    centre_offset = row_number - F.col("fit.centre")
    moving_average = F.sum(value / average_points).over(
        date_window.rowsBetween(1 - average_points, 0)
    )

    def add_features(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {
                    "place": F.row_number().over(date_window),
                    "average": moving_average,
                    **shifted_cols,
                }
            )
            .withColumn("fit", F.when(intercept.isNotNull(), fit))
            .withColumn("fit", nearest_fit)
            .select(
                *df.columns,
                (value - F.col(f"near_{offsets.index(-1)}")).alias("change"),
                F.when(row_number >= average_points, F.col("average")).alias(
                    "moving_average"
                ),
                (
                    F.col("fit.level")
                    + centre_offset
                    * (F.col("fit.slope") + centre_offset * F.col("fit.bend"))
                ).alias("smoothed"),
            )
        )

    return add_features
