"""Column functions for trimming and matching text."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: spaces, tabs and line breaks.
WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def full_match_trimmed(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``, ignoring leading and trailing whitespace."""
    return full_match(text, f"{WHITESPACE_PATTERN}(?:{pattern}){WHITESPACE_PATTERN}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings (case-sensitive)."""
    return any_of(text.contains(substring) for substring in substrings)


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Check whether the text ends with any of the suffixes (case-sensitive)."""
    return any_of(text.endswith(suffix) for suffix in suffixes)


def lookup_value(key: Column, mapping: dict, default: object = None) -> Column:
    """Look up ``key`` in a small dictionary of literals or columns."""
    return F.coalesce(
        *(F.when(key == map_key, value) for map_key, value in mapping.items()),
        F.lit(default),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
