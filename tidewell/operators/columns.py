"""Naming, ordering, choosing and typing the columns of a wide table.

These fit ``DataFrame.transform`` and work on the schema alone, unless a docstring says that a job runs.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tidewell.functions.dates import parse_date, serial_to_date, sheet_date
from tidewell.functions.numbers import is_present, nan_to_null, to_number
from tidewell.functions.text import WHITESPACE_CHARS, contains_any, trim_whitespace

# A column probably holds dates if its name has one of these words, or if all its numbers lie in this range of serials.
DATE_NAME_WORDS = ("date", "time", "year", "month")
LIKELY_DATE_SERIAL_RANGE = (1, 50000)

# Cleaning a name turns separators into underscores, removes brackets and spells out the percent sign.
_SEPARATORS = " -"
_BRACKETS = "()[]"
_PERCENT = "pct"


def column(name: str) -> Column:
    """The column with exactly this name, even if it holds dots or backticks, as sheet headers do."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_not_missing(table: DataFrame, name: str) -> Column:
    """Whether a column of any type is neither null nor NaN."""
    floating = isinstance(table.schema[name].dataType, FloatType | DoubleType)
    return is_present(column(name)) if floating else column(name).isNotNull()


def select_by_names(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """``select`` by exact names."""
    return table.select(*map(column, names))


def with_costly(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed here and only once, whatever later filters say about it.

    A plain filter would be pushed below the joins before it, to compute the value for rows that they discard, and
    twice for those they keep. A filter cannot pass the generator that makes its column.
    """
    return table.withColumn(name, F.explode(F.array(value)))


def with_non_null_column(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column and drop the rows in which it is null."""
    return with_costly(table, name, value).filter(column(name).isNotNull())


def order_columns(table: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Put the expected columns that exist first; the others follow in their own order."""
    present = table.columns
    return select_by_names(
        table, dict.fromkeys([name for name in expected if name in present] + present)
    )


def prefix_columns(
    table: DataFrame,
    prefix: str,
    exclude: Sequence[str] = ("date",),
    skip_prefixed: bool = False,
) -> DataFrame:
    """Prefix all names but the excluded ones. With ``skip_prefixed``, doing it twice changes nothing."""

    def renamed(name: str) -> str:
        return (
            name
            if name in exclude or (skip_prefixed and name.startswith(prefix))
            else prefix + name
        )

    return _rename(table, [renamed(name) for name in table.columns])


def drop_percent_columns(table: DataFrame) -> DataFrame:
    """Drop the columns with ``%`` in their name: shares derived from the series beside them."""
    return select_by_names(table, (name for name in table.columns if "%" not in name))


def clean_column_names(table: DataFrame) -> DataFrame:
    """Make headers usable as identifiers: ``Gas (%)`` becomes ``Gas_pct``. Names that then collide are an error."""
    cleaning = str.maketrans(_SEPARATORS, "_" * len(_SEPARATORS), _BRACKETS)
    return _rename(
        table,
        [
            name.strip(WHITESPACE_CHARS).translate(cleaning).replace("%", _PERCENT)
            for name in table.columns
        ],
    )


def clean_header(header: Column) -> Column:
    """:func:`clean_names` for headers that are data, as in a table of cells."""
    separated = F.translate(
        trim_whitespace(header), _SEPARATORS + _BRACKETS, "_" * len(_SEPARATORS)
    )
    return F.regexp_replace(separated, "%", _PERCENT)


def is_date_header(header: Column) -> Column:
    """Whether a header has one of the date words, in any case."""
    return contains_any(F.lower(header), DATE_NAME_WORDS)


def rename_positional(
    table: DataFrame, names: Sequence[str], allow_narrower: bool = False
) -> DataFrame:
    """Name columns from the left. Another width is an error, unless the table is narrower and that is allowed."""
    width = len(table.columns)
    if width > len(names) or (width < len(names) and not allow_narrower):
        raise ValueError(
            f"Expected {len(names)} columns ({', '.join(names)}) but found {width}"
        )
    return _rename(table, list(names[:width]))


def _rename(table: DataFrame, names: list[str]) -> DataFrame:
    repeated = [name for name, count in Counter(names).items() if count > 1]
    if repeated:
        raise ValueError(f"Several columns would be named {', '.join(repeated)}")
    return table.toDF(*names)


def take_columns(table: DataFrame, count: int) -> DataFrame:
    """The leftmost ``count`` columns."""
    return select_by_names(table, table.columns[:count])


def numeric_columns(table: DataFrame, exclude: Sequence[str] = ("date",)) -> list[str]:
    """The names of the columns of a numeric type."""
    return [
        f.name
        for f in table.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def select_numeric(table: DataFrame, exclude: Sequence[str] = ("date",)) -> DataFrame:
    """Only the columns of a numeric type."""
    return select_by_names(table, numeric_columns(table, exclude))


def to_numeric(table: DataFrame, names: Sequence[str] = ("value",)) -> DataFrame:
    """Make those of the named columns that exist doubles; junk and NaN become null."""
    numeric = numeric_columns(table, exclude=())

    def converted(name: str) -> Column:
        return (
            nan_to_null(column(name).cast("double"))
            if name in numeric
            else to_number(column(name).cast("string"))
        )

    return table.withColumns(
        {name: converted(name) for name in names if name in table.columns}
    )


def to_dates(
    table: DataFrame, names: Sequence[str] = ("date",), serials: bool = False
) -> DataFrame:
    """Make those of the named columns that exist dates. With ``serials``, numbers count as spreadsheet serials."""

    def converted(name: str) -> Column:
        kind = table.schema[name].dataType
        if isinstance(kind, StringType):
            return sheet_date(column(name)) if serials else parse_date(column(name))
        if isinstance(kind, NumericType):
            return serial_to_date(column(name)) if serials else column(name)
        return column(name).cast("date")

    return table.withColumns(
        {name: converted(name) for name in names if name in table.columns}
    )


def detect_date_columns(table: DataFrame) -> list[str]:
    """The columns that probably hold dates, by name or by range; small counts pass too. One aggregate job runs."""
    found = {
        name
        for name in table.columns
        if any(word in name.lower() for word in DATE_NAME_WORDS)
    }
    candidates = numeric_columns(table, exclude=tuple(found))
    if candidates:
        tests = (
            F.bool_and(nan_to_null(column(name)).between(*LIKELY_DATE_SERIAL_RANGE))
            for name in candidates
        )
        found.update(
            name
            for name, in_range in zip(candidates, table.agg(*tests).first())
            if in_range
        )
    return [name for name in table.columns if name in found]


def drop_empty_columns(table: DataFrame) -> DataFrame:
    """Drop the columns that hold nothing but null and NaN. One aggregate job runs."""
    filled = table.agg(
        *(F.bool_or(is_not_missing(table, name)) for name in table.columns)
    ).first()
    return select_by_names(
        table, (name for name, keep in zip(table.columns, filled) if keep)
    )
