"""Data availability checks for catalog entries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.operators.reshape import combine_sources


def compute_entry_outcomes(
    plan_df: DataFrame, source_dfs: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Count catalog ``entries`` per source, symbol and start date, and flag whether the source has data for them.

    A range ending at ``as_of`` has data if and only if the symbol's latest date up to ``as_of`` is on or after the
    start date. The source data can therefore be aggregated to one row per symbol before the join with the catalog.
    """
    last_dates_df = (
        combine_sources(
            {source: df.select("symbol", "date") for source, df in source_dfs.items()}
        )
        .filter(F.col("date") <= as_of)
        .groupBy("source", "symbol")
        .agg(F.max("date").alias("last_date"))
    )
    return (
        plan_df.filter(F.col("source").isin(*source_dfs))
        .groupBy("source", "symbol", "start_date")
        .agg(F.count("*").alias("entries"))
        .join(last_dates_df, ["source", "symbol"], "left")
        .selectExpr(
            "source",
            "symbol",
            "start_date",
            "entries",
            "(last_date >= start_date) is true as has_data",
        )
    )


def find_symbols_without_data(outcomes_df: DataFrame) -> DataFrame:
    """Return the planned symbols that have no data on or after their earliest start date."""
    return (
        outcomes_df.filter("start_date is not null")
        .groupBy("source", "symbol")
        .agg(
            F.min("start_date").alias("start_date"),
            F.bool_or("has_data").alias("has_data"),
        )
        .filter("not has_data")
        .drop("has_data")
    )


def count_outcomes_by_source(outcomes_df: DataFrame) -> DataFrame:
    """Count catalog rows per source: in total, with data (``succeeded``) and without data (``failed``)."""
    return outcomes_df.groupBy("source").agg(
        F.expr("sum(entries) as catalog_rows"),
        F.expr("sum(if(has_data, entries, 0)) as succeeded"),
        F.expr("sum(if(has_data, 0, entries)) as failed"),
    )
