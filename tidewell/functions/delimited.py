"""Parse CSV text with a variable number of fields per line, which ``from_csv`` cannot do with its fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF, keeping empty lines."""
    return F.split(text, r"\r?\n")


def split_non_empty_lines(text: Column) -> Column:
    """Split text into lines, dropping empty lines."""
    return F.array_remove(split_lines(text), "")


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Quoted fields may contain commas and escaped quotes (``""``)."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def field_text(raw_field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; return null if the result is empty."""
    unquoted = F.regexp_replace(raw_field, r'\A"|"(")|"\z', "$1")
    return (
        F.when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )


def array_index_of(array_col: Column, name: Column | str | bool) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in an array, or null if it is not found."""
    return (F.nullifzero(F.array_position(array_col, name)) - 1).cast("int")
