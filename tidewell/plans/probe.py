"""Preview a single series from any source."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.profiles import date_bounds
from tidewell.operators.reshape import clean_required
from tidewell.plans.collection import WORKBOOK_COLLECTORS
from tidewell.plans.loading import as_long
from tidewell.sources import volume
from tidewell.sources.collected import select_valid_rows
from tidewell.sources.economic import slice_series
from tidewell.sources.energy import parse_energy_records, locate_columns
from tidewell.sources.prices import standardize_bars
from tidewell.sources.tables import read_table
from tidewell.sources.workbooks import Workbooks


def read_landed_rows(spark: SparkSession, input_folder: str, source: str) -> DataFrame:
    """Read all landed data for a source in long format, ignoring the catalog."""
    if source in WORKBOOK_COLLECTORS:
        return WORKBOOK_COLLECTORS[source](Workbooks.read(spark, input_folder)).rows
    parsers = {
        "yahoo": ("price_bars", standardize_bars),
        "fred": ("econ_observations", lambda observations: observations),
        "eia": (
            "energy_responses",
            lambda responses: select_valid_rows(
                parse_energy_records(locate_columns(responses))
            ),
        ),
        "occ": (
            "volume_pages",
            lambda pages: volume.parse_daily_volumes(pages).drop("fetched_at"),
        ),
    }
    if source not in parsers:
        raise ValueError(f"Unknown source: {source}")
    table_name, parse = parsers[source]
    return as_long(parse(read_table(spark, input_folder, table_name)))


def probe_series(
    spark: SparkSession,
    input_folder: str,
    source: str,
    symbol: str,
    as_of: date,
    days: int = 30,
    limit: int = 5,
) -> DataFrame:
    """Return the earliest ``limit`` distinct data points from the ``days`` days up to ``as_of``.

    Each row includes the count and date range of all distinct points in that period. For sources with a
    ``fetched_at`` column, only the latest fetch of the series is used.
    """
    series = read_landed_rows(spark, input_folder, source.lower()).filter(
        F.col("symbol") == symbol
    )
    if "fetched_at" in series.columns:
        series = series.filter(
            F.col("fetched_at") == series.agg(F.max("fetched_at")).scalar()
        )
    points = (
        slice_series(
            clean_required(series, ["value"]),
            symbol,
            as_of - timedelta(days),
            as_of,
            "symbol",
        )
        .selectExpr("date", "symbol as series_id", "value")
        .distinct()
    )
    bounds = date_bounds(points).select(F.struct("*")).scalar()
    return (
        points.orderBy("date", "value")
        .limit(limit)
        .withColumn("bounds", bounds)
        .select(*points.columns, "bounds.*")
    )
