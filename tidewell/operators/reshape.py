"""From wide tables to the long form ``date, symbol, metric, value``, and from many long tables to one."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import any_of
from tidewell.operators.columns import (
    column,
    drop_percent_columns,
    is_not_missing,
    numeric_columns,
    order_columns,
    prefix_columns,
    select_by_names,
    to_dates,
)

LONG_COLUMNS = ("date", "symbol", "metric", "value")
COMBINED_FIRST_COLUMNS = ("date", "symbol", "value", "source")


def melt_long(
    table: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    metric_name: str = "metric",
    value_name: str = "value",
    symbol_name: str = "symbol",
) -> DataFrame:
    """Unpivot to one row per input row and value column, keeping nulls.

    The value columns are those in ``values`` that exist, or all except ``ids`` by default. If there are none, the
    table is returned unchanged. They are cast to double if all are numeric, otherwise to string. If the result has no
    symbol column, the metric is used as the symbol.
    """
    columns = table.columns
    value_cols = [
        name
        for name in (columns if values is None else values)
        if name in columns and name not in ids
    ]
    if not value_cols:
        return table
    common_type = (
        "double"
        if set(value_cols) <= set(numeric_columns(table, exclude=()))
        else "string"
    )
    typed = table.withColumns(
        {name: column(name).cast(common_type) for name in value_cols}
    )
    long = typed.unpivot(
        [column(name) for name in ids],
        [column(name) for name in value_cols],
        metric_name,
        value_name,
    )
    return (
        long
        if symbol_name in long.columns
        else long.withColumn(symbol_name, column(metric_name))
    )


def clean_required(
    table: DataFrame, required: Sequence[str], filled: Sequence[str] = ("value",)
) -> DataFrame:
    """Drop rows with a missing value in any ``filled`` column. Return no rows if a required column is absent."""
    columns = table.columns
    if not set(required) <= set(columns):
        return table.limit(0)
    return table.filter(
        ~any_of(~is_not_missing(table, name) for name in filled if name in columns)
    )


def drop_blank_rows(table: DataFrame, values: Iterable[str]) -> DataFrame:
    """Drop rows in which all ``values`` columns are null or NaN."""
    conditions = [is_not_missing(table, name) for name in values]
    return table.filter(any_of(conditions)) if conditions else table


def to_standard_long(
    table: DataFrame,
    ids: Sequence[str] = ("date",),
    expected_cols: Sequence[str] = LONG_COLUMNS,
    prefix: str = "",
    date_name: str = "date",
) -> DataFrame:
    """Convert a wide table to the standard long format.

    Prefixes column names, drops percentage columns, parses dates, unpivots, reorders columns and drops missing values.
    """
    return (
        table.transform(prefix_columns, prefix, exclude=ids)
        .transform(drop_percent_columns)
        .transform(to_dates, [date_name])
        .transform(melt_long, [name for name in ids if name in table.columns])
        .transform(order_columns, expected_cols)
        .transform(clean_required, expected_cols)
    )


def standardize_series(
    table: DataFrame,
    series_id: str | None = None,
    expected_cols: Sequence[str] = ("date", "series_id", "value"),
    id_name: str = "series_id",
) -> DataFrame:
    """Select a vendor table's expected columns, set the series ID if given, and drop rows without any value."""
    labelled = (
        table if series_id is None else table.withColumn(id_name, F.lit(series_id))
    )
    selected_cols = [name for name in expected_cols if name in labelled.columns]
    value_cols = [name for name in selected_cols if name not in ("date", id_name)]
    return drop_blank_rows(
        to_dates(select_by_names(labelled, selected_cols)), value_cols
    )


def keep_metrics(long: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Filter rows to the given metrics."""
    return long.filter(F.col("metric").isin(*metrics))


def name_series(
    long: DataFrame, symbol: Column | str, metric: Column | str
) -> DataFrame:
    """Set ``symbol`` and ``metric`` in one projection, each to a constant or an expression over the input columns."""
    return long.withColumns({"symbol": F.lit(symbol), "metric": F.lit(metric)})


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )


def combine_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union long tables keyed by source name, adding that name as a ``source`` column to tables that lack one."""
    labelled = (
        table if "source" in table.columns else table.withColumn("source", F.lit(name))
        for name, table in tables.items()
    )
    return order_columns(union_tables(labelled), COMBINED_FIRST_COLUMNS)
