"""Counts, bounds and previews of long-format tables. All aggregates use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_finite
from tidewell.operators.columns import is_not_missing


def date_bounds(
    df: DataFrame, by: Sequence[str] = (), date_name: str = "date"
) -> DataFrame:
    """Return ``row_count``, ``first_date`` and ``last_date`` per group, or for the whole table."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.min(date_name).alias("first_date"),
        F.max(date_name).alias("last_date"),
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and percentage of null or NaN values per group and column."""
    columns = columns or [name for name in df.columns if name not in by]
    null_counts = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(~is_not_missing(df, name)).alias("null_count"),
            )
            for name in columns
        )
    )
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"), null_counts.alias("counts"))
        .select(*by, "row_count", F.inline("counts"))
        .select(*by, "column_name", "row_count", "null_count")
        .withColumn("null_pct", F.try_divide(F.col("null_count") * 100.0, "row_count"))
    )


def value_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, sum, mean, min and max of the finite values per group, including groups that have none."""
    return (
        df.withColumn("value", F.when(is_finite(F.col("value")), F.col("value")))
        .groupBy(*by)
        .agg(
            F.count("value").alias("value_count"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
            F.avg("value").alias("value_mean"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
        )
        .withColumn("mean_rounded", F.round("value_mean", 2))
    )


def monthly_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per group and calendar month, ignoring null dates."""
    return (
        df.filter("date is not null")
        .groupBy(*by, F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("records"))
    )


def sort_by_date_desc(df: DataFrame) -> DataFrame:
    """Sort by date descending, nulls last. Followed by ``limit``, this runs as a top-k instead of a full sort."""
    return df.orderBy(F.desc_nulls_last("date"))


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark keeps only ``n`` rows per group in every task before the shuffle, so a huge group costs no more than
    a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
