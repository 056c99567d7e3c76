"""Build the clean layer from the raw lake, and the feature layer from the clean layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics.features import make_feature_transform
from tidewell.analytics.revisions import newest_values
from tidewell.functions.numbers import is_finite
from tidewell.session import run_concurrently
from tidewell.sources.tables import SCHEMAS
from tidewell.storage.layers import LayeredTable

CLEAN_SCHEMA = "source string, symbol string, metric string, date date, value double"
FEATURE_SCHEMA = (
    f"{CLEAN_SCHEMA}, change double, moving_average double, smoothed double"
)


def clean_table(spark: SparkSession, clean_folder: str) -> LayeredTable:
    """Return the clean table: one finite value per series and date, from the latest snapshot that has one."""
    return LayeredTable(spark, f"{clean_folder}/points", CLEAN_SCHEMA)


def quarantine_table(spark: SparkSession, clean_folder: str) -> LayeredTable:
    """Return the quarantine table: raw rows missing a date or a finite value, with the reason in ``problem``."""
    return LayeredTable(
        spark,
        f"{clean_folder}/quarantine",
        f"{SCHEMAS['snapshot_rows']}, problem string",
    )


def feature_table(spark: SparkSession, feature_folder: str) -> LayeredTable:
    """Return the feature table: clean observations plus the columns from :func:`make_feature_transform`."""
    return LayeredTable(spark, feature_folder, FEATURE_SCHEMA)


def refine_lake(
    raw_df: DataFrame,
    clean_folder: str,
    feature_folder: str,
    average_points: int = 12,
    smoothing_points: int = 13,
) -> DataFrame:
    """Rebuild the clean and feature layers without modifying the raw data, and return the stored features.

    Each table is replaced atomically, so reruns are idempotent and an interrupted run leaves the tables readable.
    """
    spark = raw_df.sparkSession
    add_features = make_feature_transform(average_points, smoothing_points)
    clean_layer = clean_table(spark, clean_folder)
    feature_layer = feature_table(spark, feature_folder)
    problem = F.when(F.isnull("date"), "no_date").when(
        ~is_finite(F.col("value")).eqNullSafe(True), "no_finite_value"
    )
    flagged_df = raw_df.withColumn("problem", problem)
    run_concurrently(
        spark,
        partial(
            quarantine_table(spark, clean_folder).replace,
            flagged_df.filter("problem is not null").hint("rebalance"),
        ),
        partial(
            clean_layer.replace, newest_values(flagged_df.filter("problem is null"))
        ),
    )
    feature_layer.replace(clean_layer.read().transform(add_features))
    return feature_layer.read()
