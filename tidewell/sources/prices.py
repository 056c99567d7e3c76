"""Daily price bars (``yahoo``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import time_sort_key
from tidewell.functions.numbers import is_finite, nan_to_null
from tidewell.operators.columns import column, order_columns, to_dates
from tidewell.operators.reshape import drop_blank_rows
from tidewell.sources.catalog import select_planned, skipped_entries
from tidewell.sources.collected import CollectionResult

SOURCE = "yahoo"
BAR_VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_ID_COLUMNS = ("date", "symbol", "fetched_at")


def standardize_bars(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Lowercase standard column names, truncate dates to days, convert NaN to null, and put ``date, symbol`` first.

    Extra vendor columns are preserved. A bar is dropped only if all its values are missing. Pass ``symbol`` to
    populate that column when the input does not have it.
    """
    renamed = bars.toDF(
        *(
            name.lower() if name.lower() in BAR_ID_COLUMNS + BAR_VALUE_COLUMNS else name
            for name in bars.columns
        )
    )
    if symbol is not None:
        renamed = renamed.withColumn("symbol", F.lit(symbol))
    float_cols = [
        name for name, dtype in renamed.dtypes if dtype in ("float", "double")
    ]
    return (
        renamed.transform(
            drop_blank_rows,
            [name for name in renamed.columns if name not in BAR_ID_COLUMNS],
        )
        .withColumns({name: nan_to_null(column(name)) for name in float_cols})
        .transform(to_dates)
        .transform(order_columns, ("date", "symbol"))
    )


def collect_price_bars(plan: DataFrame, bars: DataFrame) -> CollectionResult:
    """Collect standardized bars in each planned symbol's date range, across all fetches and without deduplicating."""
    return CollectionResult(
        select_planned(standardize_bars(bars), plan, SOURCE, "symbol"),
        skipped_entries(plan, SOURCE),
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars with a finite, positive close, keeping the latest by fetch time and then bar timestamp.

    The output has at most one row per symbol and calendar day, which bounds the size of downstream window partitions.
    """
    close = F.col("close")
    return (
        bars.filter(is_finite(close) & (close > 0))
        .withColumn("recency", time_sort_key(F.col("fetched_at"), F.col("date")))
        .groupBy("symbol", F.col("date").cast("date").alias("date"))
        .agg(*(F.max_by(name, "recency").alias(name) for name in BAR_VALUE_COLUMNS))
    )
