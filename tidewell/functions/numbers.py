"""Column functions for parsing numbers and handling null, NaN and infinite values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.text import full_match_trimmed

# Matches ASCII decimal numbers. A plain cast would also accept "12d", "0x1p3", "NaN" and "inf".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_number(text: Column) -> Column:
    """Check whether the trimmed text is a decimal number with an optional sign, decimal point and exponent."""
    return full_match_trimmed(text, DECIMAL_PATTERN)


def to_number(text: Column) -> Column:
    """Parse the text as a double, returning null if it is not a decimal number."""
    return F.when(is_number(text), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregations skip it."""
    return F.nanvl(value, F.lit(None))


def is_present(value: Column) -> Column:
    """Check whether a floating-point value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a value is present and finite. Spark orders NaN above infinity, so a range check is enough."""
    return value.between(-sys.float_info.max, sys.float_info.max)
