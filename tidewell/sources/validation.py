"""Validate source data for required columns, numeric values and parseable dates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import is_date
from tidewell.functions.delimited import field_text, array_index_of, split_raw_fields
from tidewell.functions.numbers import is_number
from tidewell.operators.columns import is_not_missing, numeric_columns
from tidewell.operators.joins import repartition_if_small
from tidewell.session import literal_table
from tidewell.sources.collected import JUNK, KEPT
from tidewell.sources.landed import with_header


class SchemaRequirements(NamedTuple):
    """A source's required columns and the subset that must be numeric."""

    required: list[str]
    numeric: list[str]


_PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
_SERIES_REQUIREMENTS = SchemaRequirements(["date", "series_id", "value"], ["value"])
_LONG_REQUIREMENTS = SchemaRequirements(
    ["date", "symbol", "metric", "value"], ["value"]
)

REQUIREMENTS = {
    "yahoo": SchemaRequirements(["date", "symbol", *_PRICE_COLUMNS], _PRICE_COLUMNS),
    "fred": _SERIES_REQUIREMENTS,
    "eia": _SERIES_REQUIREMENTS,
    "baker": _LONG_REQUIREMENTS,
    "finra": _LONG_REQUIREMENTS,
    "sp500": _LONG_REQUIREMENTS,
    "usda": _LONG_REQUIREMENTS,
    "occ": _LONG_REQUIREMENTS._replace(numeric=[]),
}


def _verdict_columns(
    known_source: Column,
    has_columns: Column,
    numbers_valid: Column,
    dates_valid: Column,
    null_fields: Column,
) -> list[Column]:
    """Build the result columns, where ``verdict`` is the first failed check or ``ok``.

    Nulls never fail a check and are counted only if all required columns are present.
    """
    structural_error = (
        F.when(F.col("row_count") == 0, "empty")
        .when(~known_source, "unknown_source")
        .when(~has_columns, "missing_columns")
    )
    verdict = F.coalesce(
        structural_error,
        F.when(~numbers_valid, "not_numeric")
        .when(~dates_valid, "bad_dates")
        .otherwise("ok"),
    )
    return [
        verdict.alias("verdict"),
        F.col("row_count"),
        F.when(structural_error.isNull(), null_fields).alias("null_fields"),
    ]


def validate_files(files: DataFrame) -> DataFrame:
    """Validate landed CSV files against their source's requirements.

    Returns ``verdict``, ``row_count`` and ``null_fields`` for each file.
    """
    rules = literal_table(
        files.sparkSession,
        [(source, *requirements) for source, requirements in REQUIREMENTS.items()],
        "source string, required array<string>, numeric array<string>",
    )

    def build_column_spec(name: Column) -> Column:
        check = F.when(name == "date", "date").when(
            F.array_contains("numeric", name), "number"
        )
        return F.struct(
            array_index_of(F.col("header"), name).alias("col_no"), check.alias("check")
        )

    text, check = F.col("text"), F.col("check")
    counts = (
        with_header(
            repartition_if_small(files, "drop_id").withColumn(
                "source", F.lower("source")
            )
        )
        .join(F.broadcast(rules), "source", "left")
        .select(
            "drop_id",
            F.size("data_lines").cast("bigint").alias("row_count"),
            F.isnotnull("required").alias("known"),
            (F.size(F.array_except("required", "header")) == 0).alias("complete"),
            F.transform("required", build_column_spec).alias("columns"),
            "data_lines",
        )
        .withColumn(
            "line", F.explode_outer(F.when(F.col("complete"), F.col("data_lines")))
        )
        .withColumn("fields", split_raw_fields(F.col("line")))
        .select("*", F.inline_outer("columns"))
        .withColumn("text", field_text(F.get("fields", "col_no")))
        .groupBy("drop_id", "row_count", "known", "complete")
        .agg(
            F.count_if(text.isNull()).alias("nulls"),
            F.count_if((check == "number") & ~is_number(text)).alias("junk_numbers"),
            F.count_if((check == "date") & text.isNotNull() & ~is_date(text)).alias(
                "junk_dates"
            ),
        )
    )
    numbers_valid = F.col("junk_numbers") == 0
    dates_valid = F.col("junk_dates") == 0
    return counts.select(
        "drop_id",
        *_verdict_columns(
            F.col("known"),
            F.col("complete"),
            numbers_valid,
            dates_valid,
            F.col("nulls"),
        )
    )


def validate_table(df: DataFrame, source: str) -> DataFrame:
    """Apply the :func:`validate_files` checks to a typed table or parsed source rows in one pass, returning one row."""
    return validate_from_counts(df.agg(*validation_aggregates(df, source)), df, source)


def validation_aggregates(df: DataFrame, source: str) -> list[Column]:
    """Return the aggregates for :func:`validate_from_counts`. A job can observe them while writing the table.

    For parsed rows, ``unreadable_numbers`` counts non-numeric values and ``unreadable_dates`` counts numeric values
    without a date. Both include rejected rows.
    """
    is_parsed = KEPT in df.columns
    required = _required_and_present(df, source)
    is_valid = F.col(KEPT) if is_parsed else F.lit(True)
    has_invalid_date = (
        F.isnull("date") & F.isnotnull("value") if is_parsed else F.lit(False)
    )
    if required and not dict(df.dtypes)["date"].startswith(("date", "timestamp")):
        has_invalid_date = F.isnotnull("date") & ~is_date(F.col("date").cast("string"))
    return [
        F.count_if(is_valid).alias("row_count"),
        sum(
            (F.count_if(is_valid & ~is_not_missing(df, name)) for name in required),
            F.lit(0).cast("bigint"),
        ).alias("nulls"),
        F.count_if(F.col(JUNK) if is_parsed else F.lit(False)).alias(
            "unreadable_numbers"
        ),
        F.count_if(has_invalid_date).alias("unreadable_dates"),
    ]


def validate_from_counts(counts: DataFrame, df: DataFrame, source: str) -> DataFrame:
    """Validate a table using its schema and the single-row result of :func:`validation_aggregates`."""
    requirements = REQUIREMENTS.get(source.lower())
    has_columns = bool(_required_and_present(df, source))
    numbers_valid = F.lit(
        has_columns and set(requirements.numeric) <= set(numeric_columns(df))
    )
    if has_columns and requirements.numeric:
        numbers_valid &= F.col("unreadable_numbers") == 0
    checks = (
        F.lit(requirements is not None),
        F.lit(has_columns),
        numbers_valid,
        F.col("unreadable_dates") == 0,
    )
    result_columns = _verdict_columns(*checks, F.col("nulls"))
    return counts.select(
        F.lit(source).alias("source"),
        *result_columns,
        "unreadable_numbers",
        "unreadable_dates"
    )


def _required_and_present(df: DataFrame, source: str) -> list[str]:
    """Return the source's required columns if all are present in ``df``, otherwise an empty list."""
    requirements = REQUIREMENTS.get(source.lower())
    return (
        requirements.required
        if requirements and set(requirements.required) <= set(df.columns)
        else []
    )
