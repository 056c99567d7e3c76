"""One-month-ahead forecasts of monthly series.

A single pooled autoregressive model is fitted to all series, so short series benefit from the data in long ones. It
predicts the next change from the previous twelve. Changes are scaled by the recent median absolute change and clipped,
which makes series of any magnitude comparable and prevents a unit error from dominating the fit.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_finite

LAGS = range(1, 13)
MAX_SCALED_CHANGE = 4.0
RIDGE_PENALTY = 20.0


def _add_lagged_changes(df: DataFrame, max_scaled_change: float) -> DataFrame:
    """Keep monthly rows with a gap-free lag history and add the scaled changes ``step_0`` (current) to ``step_12``."""
    lookback = len(LAGS) + 1
    month_window = Window.partitionBy("series_id").orderBy("date")
    abs_changes_sql = ", ".join(f"abs(change_{lag})" for lag in LAGS)
    bound_sql = f"double('{max_scaled_change}')"
    scaled_change_exprs = (
        f"greatest(-{bound_sql}, least({bound_sql}, change_{lag} / unit)) as step_{lag}"
        for lag in range(lookback)
    )
    return (
        df.filter(F.dayofmonth("date") == 1)
        .withColumns(
            {"oldest": F.lag("date", lookback).over(month_window)}
            | {
                f"value_{lag}": F.lag("value", lag).over(month_window)
                for lag in range(lookback + 1)
            }
        )
        .filter(F.col("oldest") == F.add_months("date", -lookback))
        .selectExpr(
            "*",
            *(
                f"value_{lag} - value_{lag + 1} as change_{lag}"
                for lag in range(lookback)
            ),
        )
        .selectExpr("*", f"sort_array(array({abs_changes_sql})) as sizes")
        .selectExpr(
            "*",
            f"coalesce(nullifzero(sizes[{len(LAGS) // 2}]), nullifzero(array_max(sizes))) as unit",
        )
        .selectExpr("*", *scaled_change_exprs)
    )


def fit_lag_weights(
    df: DataFrame, max_scaled_change: float = MAX_SCALED_CHANGE
) -> list[float]:
    """Fit the lag weights by ridge regression. Spark sums the normal equations; only one row per lag is collected."""
    change_cols = [f"step_{lag}" for lag in (0, *LAGS)]
    predictors = F.when(is_finite(F.col("unit")), F.array(*change_cols[1:]))
    equations_df = (
        _add_lagged_changes(df, max_scaled_change)
        .select(*change_cols, F.posexplode(predictors).alias("position", "predictor"))
        .groupBy("position")
        .agg(*(F.expr(f"sum(predictor * {name})") for name in change_cols))
    )
    cross_products = np.zeros((len(LAGS), len(change_cols)))
    for position, *sums in equations_df.collect():
        cross_products[position] = sums
    weights = np.linalg.solve(
        cross_products[:, 1:] + RIDGE_PENALTY * np.eye(len(LAGS)), cross_products[:, 0]
    )
    # Round off floating-point noise from the summation order across tasks, so the same input gives the same model.
    return weights.round(6).tolist()


def backtest(
    df: DataFrame,
    first_month: date,
    last_month: date,
    max_scaled_change: float = MAX_SCALED_CHANGE,
) -> DataFrame:
    """Train on data before ``first_month``, then make one-step-ahead forecasts for each month through ``last_month``.

    Only rows dated the first of a month are used, and only if the series has one in each of the previous 13 months.
    Model inputs are clipped to ``max_scaled_change`` times the typical absolute change; pass infinity to disable
    clipping. Returned values are never clipped.
    """
    date_col = F.col("date")
    weights = fit_lag_weights(df.filter(date_col < first_month), max_scaled_change)
    predicted_change_sql = " + ".join(
        f"{weight:.6f}d * step_{lag}" for lag, weight in zip(LAGS, weights)
    )
    forecast = F.col("forecast")
    return (
        _add_lagged_changes(
            df.filter(
                date_col.between(
                    F.add_months(F.lit(first_month), -len(LAGS) - 1), last_month
                )
            ),
            max_scaled_change,
        )
        .selectExpr(
            "series_id",
            "date",
            "value as actual",
            "value_1 as previous",
            f"value_1 + unit * ({predicted_change_sql}) as forecast",
        )
        .withColumn(
            "forecast",
            F.when(is_finite(forecast), forecast).otherwise(F.col("previous")),
        )
    )
