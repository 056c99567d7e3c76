"""K-means clustering of market symbols by mean return and volatility."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.analytics.markets import compute_close_ratios
from tidewell.session import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("mean_return", "volatility")

# Initialization steps for each attempt. A few outliers can use up the first steps and leave a cluster empty.
KMEANS_INIT_STEPS = (3, 8, 20)


def price_traits(bars_df: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute the mean and sample standard deviation of daily log returns per symbol with at least ``min_returns``."""
    log_return = F.log("ratio")
    return (
        compute_close_ratios(bars_df)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.avg(log_return).alias("mean_return"),
            F.stddev(log_return).alias("volatility"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def cluster_symbols(
    bars_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return :func:`price_traits` with a ``cluster_no`` from k-means on both features, scaled to unit variance."""
    stats_df = materialize(price_traits(bars_df), "price-traits")
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in FEATURE_COLUMNS
    )
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in zip(FEATURE_COLUMNS, stats_df.agg(*stddev_exprs).first())
        if stddev
    ]
    if not scaled_cols:
        return stats_df.withColumn("cluster_no", F.lit(0))
    features_df = stats_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    return (
        _fit_kmeans(features_df, num_clusters, seed)
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(features_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    for init_steps in KMEANS_INIT_STEPS:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=init_steps,
            maxIter=200,
            predictionCol="cluster_no",
        )
        model = kmeans.fit(features_df)
        if sum(map(bool, model.summary.clusterSizes)) == num_clusters:
            return model
    log.warning(
        "Only %d of %d clusters have symbols",
        sum(map(bool, model.summary.clusterSizes)),
        num_clusters,
    )
    return model
