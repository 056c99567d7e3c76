"""Market price queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics import markets
from tidewell.analytics.clusters import cluster_symbols
from tidewell.operators.reshape import to_standard_long
from tidewell.queries.settings import AS_OF, MARKET_INDEX, POLICY_RATE
from tidewell.sources import catalog
from tidewell.sources.economic import current_points
from tidewell.sources.prices import BAR_ID_COLUMNS, SOURCE, daily_bars
from tidewell.sources.tables import read_table, table_path


def _read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_bars")


def wide_to_long_standard(
    spark: SparkSession, folder: str, prefix: str = "PX_"
) -> DataFrame:
    """Unpivot price bars to long format, with one row per non-missing value."""
    return to_standard_long(
        _read_bars(spark, folder), ids=BAR_ID_COLUMNS, prefix=prefix
    )


def missing_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weekday gaps in each symbol's price history, for backfilling."""
    return markets.find_business_day_gaps(_read_bars(spark, folder))


def monthly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars into monthly bars."""
    return markets.aggregate_monthly_bars(daily_bars(_read_bars(spark, folder)))


def bars_with_rate_as_of(
    spark: SparkSession, folder: str, rate_series: str = POLICY_RATE
) -> DataFrame:
    """As-of join each daily close to the policy rate in effect on that date."""
    observations_df = current_points(read_table(spark, folder, "econ_observations"))
    return markets.join_rate_as_of(
        daily_bars(_read_bars(spark, folder)), observations_df, rate_series
    )


def benchmark_correlation(
    spark: SparkSession, folder: str, benchmark: str = MARKET_INDEX
) -> DataFrame:
    """Compute the correlation and beta of each symbol's daily returns against the benchmark."""
    return markets.correlate_with_benchmark(
        daily_bars(_read_bars(spark, folder)), benchmark
    )


def price_behaviour_clusters(
    spark: SparkSession, folder: str, clusters: int = 5
) -> DataFrame:
    """Cluster symbols by mean daily return and volatility."""
    return cluster_symbols(daily_bars(_read_bars(spark, folder)), clusters)


def fund_drawdown_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each symbol's total return, maximum drawdown and recovery date, plus its expense ratio if available."""
    bars_df = daily_bars(_read_bars(spark, folder)).filter(F.col("date") <= as_of)
    catalog_df = catalog.read_catalog(
        spark, table_path(folder, catalog.TABLE), allow_empty=True
    )
    return markets.compute_max_drawdowns(bars_df).join(
        catalog.expense_ratios(catalog_df, SOURCE), "symbol", "left"
    )
