"""Detect outliers, such as unit errors, by iterative sigma clipping of each series."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.session import register_modules_by_value

CLIP_DEVIATIONS = 3.9


def clip_outliers(points: DataFrame, num_stddevs: float = CLIP_DEVIATIONS) -> DataFrame:
    """Return the points removed by iterative sigma clipping, with the 1-based pass number in ``removed_in``.

    Each pass removes all points more than ``num_stddevs`` population standard deviations from the mean of the
    remaining points. Series are independent and have at most one point per calendar day, so all passes run on one
    array per series after a single shuffle. Series with no outliers in the first pass are filtered out before the UDF.
    """
    register_modules_by_value(__name__)

    @F.pandas_udf("array<int>")
    def removal_passes_udf(value_arrays: pd.Series) -> pd.Series:
        return value_arrays.map(
            lambda values: _compute_removal_passes(values, num_stddevs)
        )

    mean = F.avg("value")
    max_deviation = F.greatest(F.max("value") - mean, mean - F.min("value"))
    # The 1% margin lets borderline series through to the exact check in the UDF.
    is_suspect = max_deviation > F.stddev_pop("value") * num_stddevs * 0.99
    return (
        points.groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "value"))).alias("history"),
            is_suspect.alias("is_suspect"),
        )
        .where("is_suspect")
        .select(
            "series_id",
            "history",
            removal_passes_udf("history.value").alias("removed_in"),
        )
        .select("series_id", F.inline(F.arrays_zip("history", "removed_in")))
        .where("removed_in > 0")
        .select("series_id", "history.date", "history.value", "removed_in")
    )


def _compute_removal_passes(values: np.ndarray, num_stddevs: float) -> np.ndarray:
    """Return the number of the clipping pass that removes each value, or 0 if the value is retained."""
    removed_in = np.zeros(len(values), dtype=np.int32)
    for pass_no in count(1):
        remaining_indices = np.flatnonzero(removed_in == 0)
        remaining = values[remaining_indices]
        if remaining.size == 0 or remaining.min() == remaining.max():
            break
        is_outlier = (
            np.abs(remaining - remaining.mean()) > num_stddevs * remaining.std()
        )
        if not is_outlier.any():
            break
        removed_in[remaining_indices[is_outlier]] = pass_no
    return removed_in
