"""Data lake summaries: coverage, latest values and counts over the long-format rows of all snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_finite, is_present
from tidewell.operators.joins import inline_if_small, join_lookup
from tidewell.operators.profiles import date_bounds, top_n_per_group
from tidewell.sources.names import lake_source

SERIES_KEY = ("source", "symbol", "metric")

# 2^14 HyperLogLog registers give a standard error under 1 percent, and near-exact counts at low cardinality.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Maximum number of cutoff dates to broadcast.
MAX_CUTOFFS = 1 << 20


def filter_dated_values(df: DataFrame) -> DataFrame:
    """Return the rows that have both a date and a value."""
    return df.filter(F.isnotnull("date") & is_present(F.col("value")))


def compute_coverage(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Compute the date range and row count per symbol, optionally filtered to one ``symbol``."""
    filtered_df = df if symbol is None else df.filter(F.col("symbol") == symbol)
    return date_bounds(filtered_df, ["symbol"]).selectExpr(
        "symbol",
        "first_date as start_date",
        "last_date as end_date",
        "row_count as data_points",
    )


def count_by_source(df: DataFrame) -> DataFrame:
    """Return the exact distinct symbol count and the row count for each source."""
    return df.groupBy("source").agg(
        F.count_distinct("symbol").alias("symbol_count"),
        F.count("*").alias("total_rows"),
    )


def count_by_source_with_total(df: DataFrame) -> DataFrame:
    """Return :func:`count_by_source` plus a ``TOTAL`` row with a null symbol count, even for empty input."""
    total_df = df.agg(F.lit("TOTAL").alias("source"), F.count("*").alias("total_rows"))
    return count_by_source(df).unionByName(total_df, allowMissingColumns=True)


def get_latest_values(df: DataFrame) -> DataFrame:
    """Return each symbol's latest non-missing value and its date, breaking ties by newest snapshot, then highest value.

    Ranking by three columns requires a sort, so a hash aggregate first computes cutoff dates to filter out older rows.
    Symbols are hashed into a fixed number of buckets with one cutoff each, which bounds the broadcast size regardless
    of the number of symbols.
    """
    order_cols = [
        name for name in ("date", "snapshot_at", "value") if name in df.columns
    ]
    bucketed_df = filter_dated_values(df).withColumn(
        "lot", F.pmod(F.hash("symbol"), F.lit(MAX_CUTOFFS))
    )
    last_dates_df = bucketed_df.groupBy("lot", "symbol").agg(
        F.max("date").alias("date")
    )
    cutoffs_df = last_dates_df.groupBy("lot").agg(F.min("date").alias("cutoff"))
    return (
        bucketed_df.join(F.broadcast(cutoffs_df), "lot")
        .filter("date >= cutoff")
        .groupBy("symbol")
        .agg(F.max(F.struct(*order_cols)).alias("latest"))
        .selectExpr(
            "symbol", "latest.date as latest_date", "latest.value as latest_value"
        )
    )


def list_series(df: DataFrame) -> DataFrame:
    """Return the sorted list of metrics for each source and symbol."""
    return (
        df.groupBy(*SERIES_KEY)
        .count()
        .groupBy("source", "symbol")
        .agg(F.sort_array(F.collect_list("metric")).alias("metrics"))
        .withColumn("metric_count", F.size("metrics"))
    )


def get_latest_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` rows with a value for each source, ranked deterministically.

    These rows all fall on the source's latest ``n`` dates. Finding those dates first avoids sorting the other rows, and
    the earliest cutoff is pushed down to the scan.
    """
    valid_df = filter_dated_values(df)
    latest_dates_df = top_n_per_group(
        valid_df.select("source", "date").distinct(), ["source"], [F.desc("date")], n
    )
    cutoffs_df = inline_if_small(
        latest_dates_df.groupBy("source").agg(F.min("date").alias("cutoff"))
    )
    valid_df = valid_df.filter(
        F.col("date") >= cutoffs_df.agg(F.min("cutoff")).first()[0]
    )
    recent_df = join_lookup(
        valid_df, cutoffs_df, ["source"], spread_by=["symbol", "date"]
    ).filter("date >= cutoff")
    latest_df = top_n_per_group(
        recent_df,
        ["source"],
        [F.desc("date"), F.desc("snapshot_at"), "symbol", "metric", "value"],
        n,
    )
    return latest_df.select(
        "source", "place", "date", "snapshot_at", "symbol", "metric", "value"
    )


def estimate_monthly_symbols(df: DataFrame) -> DataFrame:
    """Return the exact count of rows with a value and their approximate distinct symbol count per source and month."""
    # Hash the symbols first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS)
    return (
        filter_dated_values(df)
        .groupBy("source", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_estimate(sketch).alias("approx_symbols"),
        )
    )


def estimate_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each series' finite values using sketches merged across tasks."""
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        df.filter(is_finite(F.col("value")))
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .selectExpr(
            *SERIES_KEY,
            "value_count",
            "quantiles[0] as p05",
            "quantiles[1] as p50",
            "quantiles[2] as p95"
        )
    )


def reconcile_catalog(catalog_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Label each source and symbol as ``both``, ``catalog_only`` or ``lake_only``, with its row count and dates."""
    catalog_symbols_df = (
        catalog_df.dropna(subset=["source", "symbol"])
        .select(lake_source(F.col("source")).alias("source"), "symbol")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    status = (
        F.when(F.isnull("listed"), "lake_only")
        .when(F.isnull("row_count"), "catalog_only")
        .otherwise("both")
    )
    return catalog_symbols_df.join(
        date_bounds(lake_df, ["source", "symbol"]), ["source", "symbol"], "full"
    ).select(
        "source",
        "symbol",
        status.alias("status"),
        F.zeroifnull("row_count").alias("row_count"),
        "first_date",
        "last_date",
    )
