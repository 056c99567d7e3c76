"""Detect renamed series: identical data published under different series IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.components import connected_components
from tidewell.operators.joins import join_lookup
from tidewell.session import materialize


def compute_window_fingerprints(
    points: DataFrame, window_size: int, min_distinct: int
) -> DataFrame:
    """Compute a 128-bit fingerprint (``print_a, print_b``) for each sliding window of ``window_size`` points.

    Both dates and values are hashed. Windows with fewer than ``min_distinct`` distinct values are excluded, because
    flat series match by chance. Across a trillion windows, the probability of any collision is about 1 in 10^15.
    """
    sliding_window = (
        Window.partitionBy("series_id").orderBy("date").rowsBetween(1 - window_size, 0)
    )
    # Adding zero normalizes -0.0 to 0.0.
    values = F.collect_list(F.col("value") + 0.0).over(sliding_window)
    return (
        points.withColumns(
            {"dates": F.collect_list("date").over(sliding_window), "values": values}
        )
        .filter(
            (F.size("values") == window_size)
            & (F.size(F.array_distinct("values")) >= min_distinct)
        )
        .selectExpr(
            "series_id",
            "xxhash64(dates, values) as print_a",
            "xxhash64(values, dates) as print_b",
        )
    )


def group_renamed_series(
    points: DataFrame, window_size: int = 12, min_distinct: int = 6
) -> DataFrame:
    """Group series into connected components by shared fingerprints; ``group_id`` is the group's minimum series ID.

    Each series is linked only to the minimum series ID with the same fingerprint, so a fingerprint shared by ``n``
    series produces ``n`` edges rather than one per pair.
    """
    join_keys = ["print_a", "print_b"]
    fingerprints = materialize(
        compute_window_fingerprints(points, window_size, min_distinct), "stretches"
    )
    duplicates = (
        fingerprints.groupBy(*join_keys)
        .agg(F.min("series_id").alias("first_series"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(
        fingerprints, duplicates, join_keys, spread_by=["series_id"]
    ).select("series_id", "first_series")
    members = connected_components(edges).toDF("series_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_with_size = join_lookup(
        members, group_sizes, ["group_id"], spread_by=["series_id"]
    )
    return members_with_size.select("series_id", "group_id", "group_size")
