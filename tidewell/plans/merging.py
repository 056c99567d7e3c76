"""Upsert newly fetched observations into stored series and report the merge action for each data point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics.lake import filter_dated_values
from tidewell.session import materialize
from tidewell.sources.economic import newest_pulls, drop_missing_observations
from tidewell.storage.layers import LayeredTable

SCHEMA = "symbol string, date date, value double, revision bigint"
POINT_KEY_COLUMNS = ["symbol", "date"]


def open_point_table(spark: SparkSession, root: str) -> LayeredTable:
    """Open or create a table that resolves each symbol and date to the value of its latest revision."""

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        latest_value = F.max_by("value", "revision").alias("value")
        return df.groupBy(POINT_KEY_COLUMNS).agg(
            latest_value, F.max("revision").alias("revision")
        )

    return LayeredTable(spark, root, SCHEMA, get_latest_revisions)


def read_snapshot_points(lake: DataFrame, source: str) -> DataFrame:
    """Return ``symbol, date, value`` from a source's latest snapshot, keeping the maximum value for duplicate keys."""
    source_df = lake.filter(F.col("source") == source)
    latest_df = source_df.filter(
        F.col("snapshot_at") == source_df.agg(F.max("snapshot_at")).scalar()
    )
    return (
        filter_dated_values(latest_df)
        .groupBy("symbol", "date")
        .agg(F.max("value").alias("value"))
    )


def get_latest_fetched_points(observations: DataFrame) -> DataFrame:
    """Return the latest fetched ``value`` per ``symbol`` and ``date``. Missing values do not count as updates."""
    return newest_pulls(drop_missing_observations(observations)).selectExpr(
        "series_id as symbol", "date", "value"
    )


def upsert_points(table: LayeredTable, points: DataFrame) -> DataFrame:
    """Upsert ``points``, which have one row per symbol and date, and return the whole table. Nothing is deleted.

    Only ``points`` are written; existing rows are read lazily. In the result, ``previous_value`` is the value before
    this merge, and ``action`` is ``inserted``, ``updated``, ``unchanged`` (matched with the same value) or ``kept``
    (absent from ``points``).
    """
    existing_df = table.read().selectExpr(*POINT_KEY_COLUMNS, "value as previous_value")
    points = materialize(points, "points")
    table.append(
        points.withColumn("revision", F.lit(table.next_number()).cast("bigint"))
    )
    new, old = F.col("value"), F.col("previous_value")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    joined_df = existing_df.join(points, POINT_KEY_COLUMNS, "full")
    return joined_df.select(
        *POINT_KEY_COLUMNS,
        F.coalesce(new, old).alias("value"),
        old,
        action.alias("action")
    )
