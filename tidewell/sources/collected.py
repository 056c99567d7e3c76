"""The result of collecting a source: parsed rows, plus problem rows for invalid inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import to_number
from tidewell.functions.text import any_of, trim_whitespace
from tidewell.operators.columns import with_costly, with_non_null_column

# Flag columns for rows parsed from text: JUNK marks non-numeric values, KEPT marks rows included in the result.
JUNK, KEPT = "_junk", "_kept"


@dataclass(frozen=True)
class CollectionResult:
    """Lazily evaluated output of a source. Invalid inputs are recorded in ``problems`` and do not block the rest.

    ``parsed`` also includes rows that failed to parse, so that validation can count them.
    """

    parsed: DataFrame
    problems: DataFrame

    @property
    def rows(self) -> DataFrame:
        return select_valid_rows(self.parsed)


def parse_numeric_values(
    df: DataFrame,
    raw_value: Column,
    output_cols: Sequence[str],
    required: Sequence[str] = ("value",),
) -> DataFrame:
    """Parse ``raw_value`` into a numeric ``value``, and select ``output_cols`` plus both flag columns.

    A row is flagged ``KEPT`` if all ``required`` columns are non-null.
    """
    value = to_number(raw_value)
    parsed = (
        with_costly(df, "value", value)
        if "value" in required
        else df.withColumn("value", value)
    )
    is_malformed = F.isnull("value") & (trim_whitespace(raw_value) != "")
    is_valid = ~any_of(map(F.isnull, required))
    return parsed.select(*output_cols, is_malformed.alias(JUNK), is_valid.alias(KEPT))


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Filter to valid rows and drop the flag columns. Input without flags is returned unchanged."""
    return parsed.filter(KEPT).drop(JUNK, KEPT) if KEPT in parsed.columns else parsed


def build_problem_rows(
    inputs: DataFrame, input_kind: str, id_col: str, problem: Column | str
) -> DataFrame:
    """Return one row per input for which ``problem`` (a literal or column expression) is not null."""
    invalid_inputs = with_non_null_column(inputs, "problem", F.lit(problem))
    return invalid_inputs.select(
        F.lit(input_kind).alias("input_kind"),
        F.col(id_col).cast("string").alias("input_id"),
        "problem",
    )
