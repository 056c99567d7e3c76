"""Date parsing, arithmetic and formatting.

Each value is parsed independently, and invalid date strings return null instead of raising an error. Nothing here
depends on the session time zone or the system clock.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_number
from tidewell.functions.text import full_match, full_match_trimmed, trim_whitespace

# Spreadsheet serial dates count days since this epoch; the maximum serial is 9999-12-31.
SERIAL_DATE_EPOCH = date(1899, 12, 30)
FIRST_SERIAL, LAST_SERIAL = 1, 2958465

UNKNOWN = "Unknown"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_OR_DAY_PATTERN = "[0-9]{1,2}"
_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_REFERENCE_MONDAY = date(1970, 1, 5)


def _normalize_separators(text: Column) -> Column:
    return F.replace(text, F.lit("/"), F.lit("-"))


def iso_date(text: Column) -> Column:
    """Parse a ``Y-M-D`` string as a date without trimming it; month and day may have one or two digits."""
    return F.when(
        full_match(
            text, f"{_YEAR_PATTERN}-{_MONTH_OR_DAY_PATTERN}-{_MONTH_OR_DAY_PATTERN}"
        ),
        text.try_cast("date"),
    )


def _fall_back_to_formats(day: Column, text: Column, formats: Sequence[str]) -> Column:
    return F.coalesce(
        day, *(F.try_to_date(trim_whitespace(text), pattern) for pattern in formats)
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Trim and parse a date string, trying ``Y-M-D``, ``Y/M/D``, ``M/D/Y``, ``D/M/Y`` and ``Y-M-D H:M:S`` in order.

    Fall back to any additional Spark datetime ``formats``, such as ``MMM d, yyyy`` for ``Mar 31, 2024``.
    """
    normalized = _normalize_separators(trim_whitespace(text))
    year_last = f"({_MONTH_OR_DAY_PATTERN})-({_MONTH_OR_DAY_PATTERN})-({_YEAR_PATTERN})"
    month_first, day_first = (
        F.regexp_replace(normalized, year_last, repl)
        for repl in ("$3-$1-$2", "$3-$2-$1")
    )
    # If the first field is 1-12 and M/D/Y fails, the second field cannot be a valid month, so D/M/Y would fail too.
    iso_text = (
        F.when(
            full_match_trimmed(
                text,
                f"{_YEAR_PATTERN}(?:-{_MONTH_OR_DAY_PATTERN}-{_MONTH_OR_DAY_PATTERN}(?: {_TIME_PATTERN})?|/{_MONTH_OR_DAY_PATTERN}/{_MONTH_OR_DAY_PATTERN})",
            ),
            normalized,
        )
        .when(
            full_match_trimmed(
                text, f"(?:0?[1-9]|1[0-2])/{_MONTH_OR_DAY_PATTERN}/{_YEAR_PATTERN}"
            ),
            month_first,
        )
        .when(
            full_match_trimmed(
                text, f"{_MONTH_OR_DAY_PATTERN}/{_MONTH_OR_DAY_PATTERN}/{_YEAR_PATTERN}"
            ),
            day_first,
        )
    )
    return _fall_back_to_formats(iso_text.try_cast("date"), text, formats)


def is_date(text: Column) -> Column:
    """Return whether :func:`parse_date` can parse the string; false for null."""
    return parse_date(text).isNotNull()


def serial_to_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, truncating the fraction: 45292.75 becomes 2024-01-01."""
    days = F.when(serial.between(FIRST_SERIAL, LAST_SERIAL), serial.try_cast("int"))
    return F.date_add(F.lit(SERIAL_DATE_EPOCH), days)


def sheet_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a date from a spreadsheet cell containing either a date string or a serial number."""
    return F.when(is_number(text), serial_to_date(text.try_cast("double"))).otherwise(
        parse_date(text, formats)
    )


def period_start(text: Column) -> Column:
    """Trim and parse a ``Y-M-D``, ``Y-M`` or ``Y`` string as the first day of that period."""
    return F.when(
        full_match_trimmed(text, f"{_YEAR_PATTERN}(?:-{_MONTH_OR_DAY_PATTERN}){{0,2}}"),
        trim_whitespace(text).try_cast("date"),
    )


def month_end(text: Column, formats: Sequence[str] = ()) -> Column:
    """Trim and parse a ``Y-M`` string as the last day of that month, falling back to any additional ``formats``."""
    first_day = F.when(
        full_match_trimmed(text, f"{_YEAR_PATTERN}-{_MONTH_OR_DAY_PATTERN}"),
        trim_whitespace(text).try_cast("date"),
    )
    return F.last_day(_fall_back_to_formats(first_day, text, formats))


def month_end_of(year: Column, month: Column) -> Column:
    """Return the month-end date for a numeric year and month, or null if they are invalid."""
    return month_end(F.format_string("%04d-%d", year, month))


def month_day(text: Column, year: Column) -> Column:
    """Parse an ``M/D`` string as a date in ``year``."""
    return iso_date(
        F.when(
            full_match(text, f"{_MONTH_OR_DAY_PATTERN}/{_MONTH_OR_DAY_PATTERN}"),
            F.concat_ws("-", year, _normalize_separators(text)),
        )
    )


def year_start(year: Column) -> Column:
    """Return January 1 of ``year``."""
    return F.make_date(year, F.lit(1), F.lit(1))


def quarter_ends(year: Column) -> Column:
    """Return an array of the four quarter-end dates of ``year``."""
    first_day = year_start(year)
    return F.array(
        *(F.last_day(F.add_months(first_day, months)) for months in (2, 5, 8, 11))
    )


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day) - 1


def previous_month_start(day: Column) -> Column:
    """Return the first day of the previous month, relative to ``day``."""
    return F.add_months(F.trunc(day, "month"), -1)


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month from the month of ``start`` through that of ``end``; empty if reversed."""
    first_month = F.trunc(start, "month")
    return _build_date_sequence(
        month_index(end) - month_index(start) + 1,
        lambda i: F.add_months(first_month, i),
    )


def date_range(start: Column, end: Column, frequency: str) -> Column:
    """Return an array of days (``D``), month ends (``M``) or year ends (``Y``) from ``start`` to ``end`` inclusive."""
    end_exclusive = F.date_add(end, 1)
    if frequency == "D":
        return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())
    if frequency == "M":
        return _build_date_sequence(
            month_index(end_exclusive) - month_index(start),
            lambda i: F.last_day(F.add_months(start, i)),
        )
    if frequency == "Y":
        year = F.year(start)
        return _build_date_sequence(
            F.year(end_exclusive) - year,
            lambda i: F.make_date(year + i, F.lit(12), F.lit(31)),
        )
    raise ValueError(f"Frequency must be D, M or Y, not {frequency!r}")


def _build_date_sequence(
    count: Column, index_to_date: Callable[[Column], Column]
) -> Column:
    return F.when(
        count > 0, F.transform(F.sequence(F.lit(0), count - 1), index_to_date)
    ).otherwise(F.array())


def business_day_index(day: Column) -> Column:
    """Return a sequential index that increases by one per weekday. Weekends map to the following Monday's index."""
    weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return (weeks * 5 + F.least(F.weekday(day), F.lit(5))).cast("int")


def business_day_from_index(index: Column) -> Column:
    """Convert a :func:`business_day_index` value back to its weekday date."""
    return F.date_add(
        F.lit(_REFERENCE_MONDAY), (index + F.floor(index / 5) * 2).cast("int")
    )


def add_business_days(day: Column, days: Column | int) -> Column:
    """Roll weekends forward to Monday, then add ``days`` weekdays, ignoring holidays; null if ``days`` is negative."""
    days = F.lit(days)
    return F.when(days >= 0, business_day_from_index(business_day_index(day) + days))


def range_status(start: Column, end: Column) -> Column:
    """Classify a date range as ``ok``, ``reversed`` (start is after end) or ``unreadable`` (either bound is null)."""
    return (
        F.when(start <= end, "ok").when(start > end, "reversed").otherwise("unreadable")
    )


def validate_date_range(start: date, end: date) -> None:
    """Raise ``ValueError`` if ``start`` is after ``end``."""
    if start > end:
        raise ValueError(f"Start date {start} is after end date {end}")


def format_date(day: Column, pattern: str | None = None) -> Column:
    """Format a date as ``YYYY-MM-DD`` or with a Spark datetime ``pattern``; null becomes ``Unknown``."""
    text = F.date_format(day, pattern) if pattern else day.cast("date").cast("string")
    return F.coalesce(text, F.lit(UNKNOWN))


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``; null becomes ``Unknown``."""
    return F.coalesce(
        F.substring_index(moment.cast("timestamp_ntz").cast("string"), ".", 1),
        F.lit(UNKNOWN),
    )


def format_range(start: Column, end: Column) -> Column:
    """Format a date range as ``YYYY-MM-DD to YYYY-MM-DD``; a null bound becomes ``Unknown``."""
    return F.concat_ws(" to ", format_date(start), format_date(end))


def snapshot_id(moment: Column) -> Column:
    """Format a timestamp as a ``YYYYMMDD_HHMMSS`` snapshot ID. IDs sort chronologically."""
    return F.translate(format_timestamp(moment), " -:", "_")


def format_snapshot_id(moment: datetime) -> str:
    """Format a run's ``datetime`` as a snapshot ID, matching :func:`snapshot_id`."""
    return moment.strftime("%Y%m%d_%H%M%S")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, matching the timestamp type of the landed tables."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its calendar day."""
    return moment.cast("date").cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding ``date_trunc``, which depends on the session time zone and DST."""
    return truncate_to_day(moment) + F.make_dt_interval(hours=F.hour(moment))


def time_sort_key(primary: Column, tiebreaker: Column) -> Column:
    """Encode two dates or ``timestamp_ntz`` values as an exact decimal that sorts by ``primary``, then ``tiebreaker``.

    Unlike a struct, the key is fixed-width, so aggregates that rank by it can use hash instead of sort aggregation.
    """
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    major, minor = (
        (moment.cast("timestamp_ntz") - epoch).cast("decimal(18,6)")
        for moment in (primary, tiebreaker)
    )
    return major * F.lit(10**18).cast("decimal(19,0)") + minor
