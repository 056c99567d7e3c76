"""Aggregations, gap detection, correlations and drawdowns for market prices.

Unless noted otherwise, these functions take daily bars with one row per symbol and calendar day, which bounds the
size of every window partitioned by symbol.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.dates import (
    business_day_from_index,
    business_day_index,
    date_range,
)
from tidewell.functions.numbers import is_present, nan_to_null
from tidewell.operators.joins import inline_if_small, join_lookup


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars to one OHLCV bar per symbol and month, ignoring missing values in each column."""
    valid_open_date = F.when(is_present(F.col("open")), F.col("date"))
    return bars.groupBy("symbol", F.last_day("date").alias("month_end")).agg(
        F.min_by("open", valid_open_date).alias("open"),
        F.max(nan_to_null(F.col("high"))).alias("high"),
        F.min(nan_to_null(F.col("low"))).alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").cast("int").alias("trading_days"),
    )


def find_business_day_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive weekdays with no close, between two weekdays that have one.

    The input may contain duplicate bars from multiple fetches.
    """
    prev_day_index = F.lag("day_no").over(
        Window.partitionBy("symbol").orderBy("day_no")
    )
    day = F.col("date").cast("date")
    return (
        raw_bars.filter(is_present(F.col("close")) & (F.weekday(day) < 5))
        .select("symbol", business_day_index(day).alias("day_no"))
        .distinct()
        .withColumn("first_missing", prev_day_index + 1)
        .filter("first_missing < day_no")
        .select(
            "symbol",
            business_day_from_index(F.col("first_missing")).alias("gap_start"),
            business_day_from_index(F.col("day_no") - 1).alias("gap_end"),
            F.expr("day_no - first_missing as missing_days"),
        )
    )


def join_rate_as_of(
    bars: DataFrame, points: DataFrame, rate_series_id: str
) -> DataFrame:
    """As-of join each close to the latest ``rate`` and its ``rate_date``; both are null before the first rate.

    The rate series is forward-filled to every calendar day in the bars' date range, which turns the as-of join into
    an equi-join lookup and avoids shuffling the bars.
    """
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in bars.agg(F.min("date"), F.max("date")).first()
    )
    next_date = F.lead("date").over(Window.partitionBy("series_id").orderBy("date"))
    daily_rates = (
        points.filter(
            (F.col("series_id") == rate_series_id) & (F.col("date") <= max_date)
        )
        .withColumn("holds_until", F.coalesce(F.date_sub(next_date, 1), max_date))
        .withColumn(
            "day",
            F.explode(
                date_range(F.greatest("date", min_date), F.col("holds_until"), "D")
            ),
        )
        .selectExpr("day as date", "date as rate_date", "value as rate")
    )
    bars_with_rates = join_lookup(
        bars, inline_if_small(daily_rates), ["date"], ["symbol"], "left"
    )
    return bars_with_rates.select("symbol", "date", "close", "rate_date", "rate")


def compute_close_ratios(bars: DataFrame) -> DataFrame:
    """Return the ``ratio`` of each close to the symbol's previous close, along with both dates."""
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    return bars.select(
        "symbol",
        "date",
        F.lag("date").over(symbol_window).alias("previous_date"),
        (F.col("close") / F.lag("close").over(symbol_window)).alias("ratio"),
    ).filter("previous_date is not null")


def correlate_with_benchmark(
    bars: DataFrame, benchmark: str, min_pairs: int = 20
) -> DataFrame:
    """Compute each symbol's correlation and beta to the benchmark, pairing returns on both start and end date."""
    returns = compute_close_ratios(bars).withColumn("own", F.col("ratio") - 1)
    market_returns = returns.filter(F.col("symbol") == benchmark).selectExpr(
        "date", "previous_date", "own as market"
    )
    symbol_varies, market_varies = (
        F.min(name) < F.max(name) for name in ("own", "market")
    )
    covariance = F.covar_pop("own", "market")
    correlation = F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market"))
    return (
        returns.filter(F.col("symbol") != benchmark)
        .transform(
            join_lookup,
            inline_if_small(market_returns),
            ["date", "previous_date"],
            ["symbol"],
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pairs"),
            F.when(symbol_varies & market_varies, correlation).alias("correlation"),
            F.when(market_varies, F.try_divide(covariance, F.var_pop("market"))).alias(
                "beta"
            ),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's date range, total return and maximum drawdown from its running peak close.

    The drawdown runs from the last date at the peak to the first date at the trough. The recovery date is the first
    later date that closes at or above the peak. All three dates are null for a symbol with no drawdown.
    """
    forward_window, backward_window = (
        Window.partitionBy("symbol")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
        for order in (F.asc("date"), F.desc("date"))
    )
    peak_date = F.when(F.col("close") == F.col("peak"), F.col("date"))
    drawdown_dates = F.struct(
        F.max(peak_date).over(forward_window).alias("peak_date"),
        F.col("date").alias("trough_date"),
        F.min(peak_date).over(backward_window).alias("recovered_on"),
    )
    drawdown_sort_key = F.when(
        F.col("drawdown") > 0, F.struct(-F.col("drawdown"), "date")
    )
    return (
        bars.withColumn("peak", F.max("close").over(forward_window))
        .withColumns(
            {"drawdown": 1 - F.col("close") / F.col("peak"), "fall": drawdown_dates}
        )
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias(
                "total_return"
            ),
            F.max("drawdown").alias("max_drawdown"),
            F.min_by("fall", drawdown_sort_key).alias("fall"),
        )
        .select("*", "fall.*")
        .drop("fall")
    )
