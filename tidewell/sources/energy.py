"""Energy series (``eia``): each response is a small table whose date and value columns must be inferred."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import period_start
from tidewell.functions.delimited import array_index_of
from tidewell.functions.numbers import is_number
from tidewell.functions.text import contains_any
from tidewell.operators.columns import with_costly
from tidewell.operators.joins import repartition_if_small
from tidewell.sources.catalog import select_planned, skipped_entries
from tidewell.sources.collected import (
    CollectionResult,
    parse_numeric_values,
    build_problem_rows,
)

SOURCE = "eia"

# Keywords that identify a date column, and the data types treated as numeric.
DATE_WORDS = ("date", "time", "period")
NUMERIC_TYPES = ("float", "int")


def _first_matching_column(predicate: Callable[[Column, Column], Column]) -> Column:
    return array_index_of(F.transform("names", predicate), True)


def locate_columns(responses: DataFrame) -> DataFrame:
    """Add the ``date_col`` and ``value_col`` indexes for each response, or null if not found.

    The date column is the one named ``date``, or else the first whose name contains a date keyword. Of the remaining
    columns, the value column is the one named ``value``, falling back to the first numeric column other than
    ``series_id`` and then to the first column. Name matching is case-insensitive.
    """
    date_col = F.col("date_col")

    def is_measure(name: Column, index: Column) -> Column:
        return (
            (index != date_col)
            & F.get("header.dtype", index).isin(*NUMERIC_TYPES)
            & (name != "series_id")
        )

    column_names = F.transform(
        "header.name", lambda name: F.lower(F.coalesce(name, F.lit("")))
    )
    date_index = F.coalesce(
        array_index_of(F.col("names"), "date"),
        _first_matching_column(lambda name, _: contains_any(name, DATE_WORDS)),
    )
    value_index = F.coalesce(
        array_index_of(F.col("names"), "value"),
        _first_matching_column(is_measure),
        _first_matching_column(lambda _, index: index != date_col),
    )
    return (
        responses.withColumn("names", column_names)
        .withColumn("date_col", date_index)
        .withColumn("value_col", value_index)
    )


def parse_energy_records(responses: DataFrame) -> DataFrame:
    """Explode and parse the records in the output of :func:`locate_columns`.

    Each period is converted to its start date. Records with both a date and a numeric value are flagged as valid.
    """
    records = (
        responses.withColumn("record", F.explode("records"))
        .selectExpr(
            "*", "get(record, date_col) as period", "get(record, value_col) as figure"
        )
        .transform(with_costly, "date", period_start(F.col("period")))
    )
    output_cols = ["response_id", "date", "series_id", "value", "fetched_at"]
    return parse_numeric_values(
        records, F.col("figure"), output_cols, required=["date", "value"]
    )


def collect_energy_series(plan: DataFrame, responses: DataFrame) -> CollectionResult:
    """Collect each planned series' records within its date range, across all responses and without deduplicating."""

    def is_parseable(record: Column) -> Column:
        return period_start(F.get(record, "date_col")).isNotNull() & is_number(
            F.get(record, "value_col")
        )

    annotated_responses = locate_columns(repartition_if_small(responses, "response_id"))
    problem = (
        F.when(F.isnull("header"), "no_header")
        .when(F.isnull("date_col"), "no_date_column")
        .when(F.isnull("value_col"), "no_value_column")
        .when(F.isnull("records") | (F.size("records") == 0), "no_records")
        .when(
            ~F.exists("records", is_parseable).eqNullSafe(True), "no_readable_records"
        )
    )
    parsed = select_planned(
        parse_energy_records(annotated_responses).drop("fetched_at"),
        plan,
        SOURCE,
        "series_id",
    )
    response_problems = build_problem_rows(
        locate_columns(responses), "response", "response_id", problem
    )
    return CollectionResult(
        parsed, skipped_entries(plan, SOURCE).union(response_problems)
    )
