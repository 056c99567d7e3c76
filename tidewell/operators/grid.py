"""Operators for sheets stored as cell tables with the columns ``sheet_id, row_no, col_no, val``.

Positional rules (skip rows, find the header, read below an anchor) become filters and joins on ``row_no`` and
``col_no``, so all sheets of all workbooks are read in one query plan. Sheet metadata is pre-aggregated and joined back
with :func:`join_lookup`. No aggregation collects more than one row of one sheet into a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import parse_date, serial_to_date
from tidewell.functions.numbers import to_number
from tidewell.functions.text import contains_any, full_match_trimmed
from tidewell.operators.columns import (
    LIKELY_DATE_SERIAL_RANGE,
    clean_header,
    is_date_header,
    rename_positional,
)
from tidewell.operators.joins import fits_broadcast, inline_if_small, join_lookup
from tidewell.session import materialize

# A year from 1900 to 2099 with an optional letter suffix, e.g. "2024F". A header row contains at least four.
CENTURIES = ("19", "20")
YEAR_TOKEN = f"(?:{'|'.join(CENTURIES)})[0-9][0-9][A-Z]?"
MIN_HEADER_YEARS = 4

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def drop_null_cells(cells: DataFrame) -> DataFrame:
    """Drop cells with a null value, which are equivalent to absent cells."""
    return cells.filter("val is not null")


def select_sheets(sheets: DataFrame, sheet: str | int | None) -> DataFrame:
    """Filter sheets by exact name or position, or return all of them if ``sheet`` is None."""
    return sheets if sheet is None else sheets.filter(is_sheet(sheet))


def is_sheet(sheet: str | int) -> Column:
    """Return a predicate that matches a sheet by exact name or position."""
    return F.col("sheet_name" if isinstance(sheet, str) else "sheet_no") == sheet


def join_sheet_metadata(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join cells to ``metadata``, which has one row per ``sheet_id``."""
    return join_lookup(cells, metadata, ["sheet_id"], spread_by=["row_no"])


def join_column_metadata(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join cells to ``metadata``, which has one row per ``sheet_id`` and ``col_no``."""
    return join_lookup(cells, metadata, ["sheet_id", "col_no"], spread_by=["row_no"])


def join_row_metadata(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join cells to ``metadata``, which specifies one ``row_no`` per ``sheet_id``.

    Most sheets have their header in the same few rows. When the metadata is too large to broadcast, a semi join on its
    distinct row numbers therefore still filters out most cells before the shuffle.
    """
    if fits_broadcast(metadata):
        return cells.join(F.broadcast(metadata), ["sheet_id", "row_no"])
    row_nos = inline_if_small(metadata.select("row_no").distinct())
    return join_lookup(cells, row_nos, ["row_no"], ["sheet_id"], "left_semi").join(
        metadata, ["sheet_id", "row_no"]
    )


def group_cells_by_row(
    cells: DataFrame, sheet_columns: Sequence[str] = ("sheet_id",)
) -> DataFrame:
    """Collect each sheet row's non-null cells into a ``cells`` array of ``col_no, val`` structs, in column order."""
    sorted_cells = F.sort_array(F.collect_list(F.struct("col_no", "val")))
    return (
        drop_null_cells(cells)
        .groupBy(*sheet_columns, "row_no")
        .agg(sorted_cells.alias("cells"))
    )


def get_cell_value(cells_column: str, col_no: Column | int) -> Column:
    """Return the value at ``col_no`` in a row's cell array, or null if that cell is empty."""
    return F.get(
        f"{cells_column}.val",
        (F.array_position(f"{cells_column}.col_no", col_no) - 1).cast("int"),
    )


def zip_cells(col_nos: Column, values: Column) -> Column:
    """Zip arrays of column numbers and values into a row's cell array."""
    return F.arrays_zip(col_nos.alias("col_no"), values.alias("val"))


def width() -> Column:
    """Aggregate a sheet's non-null cells to its ``width``: the number of columns up to the rightmost cell."""
    return (F.max("col_no") + 1).alias("width")


def anchor_row(label: str) -> Column:
    """Aggregate a sheet's cells to its ``anchor_row``: the first row below the title whose column 0 is ``label``."""
    is_anchor = (F.col("col_no") == 0) & (F.col("row_no") > 0) & (F.col("val") == label)
    return F.min(F.when(is_anchor, F.col("row_no"))).alias("anchor_row")


def find_metric_row(pattern: str, exclude: str | None = None) -> Column:
    """Aggregate a sheet's rows to the first whose label matches ``pattern`` but not ``exclude``, ignoring case."""
    label = get_cell_value("cells", 0)
    return _first_matching_row(
        label.rlike(f"(?iU){pattern}")
        & (~label.rlike(f"(?iU){exclude}") if exclude else True)
    )


def find_year_header() -> Column:
    """Aggregate a sheet's rows to the first with at least ``MIN_HEADER_YEARS`` years after column 0."""
    return _first_matching_row(F.size(F.filter("cells", _is_year)) >= MIN_HEADER_YEARS)


def extract_year_tokens(header_cells: Column) -> Column:
    """Return the header cells from the first year-only cell on, replacing each value with its year token or null.

    A token, such as ``2024F``, must match a whole word. Year-over-year change columns get null.
    """
    token_pattern = F.lit(f"(?<!{_WORD_CHARACTER}){YEAR_TOKEN}(?!{_WORD_CHARACTER})")

    def extract_token(cell: Column) -> Column:
        token = F.when(
            ~F.lower(cell["val"]).contains("change"),
            F.regexp_substr(cell["val"], token_pattern),
        )
        return cell.withField("val", token)

    first_year_position = F.array_position(
        F.transform(header_cells, _is_year), True
    ).cast("int")
    return F.transform(
        F.slice(header_cells, first_year_position, F.size(header_cells)), extract_token
    )


def _is_year(cell: Column) -> Column:
    return (
        (cell["col_no"] > 0)
        & contains_any(cell["val"], CENTURIES)
        & full_match_trimmed(cell["val"], YEAR_TOKEN)
    )


def _first_matching_row(condition: Column) -> Column:
    """Return the ``row_no`` and ``cells`` of the first row that meets the condition."""
    return F.min(F.when(condition, F.struct("row_no", "cells")))


def to_records(
    cells: DataFrame,
    sheets: DataFrame,
    skip_rows: Column | int = 0,
    header: bool = True,
) -> DataFrame:
    """Return one record per non-empty data row of ``sheets``, with ``names`` and ``cells`` arrays in column order.

    ``skip_rows`` may be an expression over ``sheets``. The first remaining row is the header, and an empty header cell
    is named ``Unnamed: <col_no>``. With ``header=False`` that row is data and the names are the column numbers.
    """
    widths = drop_null_cells(cells).groupBy("sheet_id").agg(width())
    first_rows = sheets.select("sheet_id", F.lit(skip_rows).alias("row_no"))
    dense_cells = _to_dense_array(F.col("cells"), F.col("width"))
    layouts = first_rows.join(widths, "sheet_id")
    if header:
        headers = group_cells_by_row(join_row_metadata(cells, first_rows))
        layouts = layouts.join(headers.drop("row_no"), "sheet_id", "left")
        names = F.transform(
            dense_cells,
            lambda name, col_no: F.coalesce(
                name, F.format_string("Unnamed: %d", col_no)
            ),
        )
    else:
        names = F.sequence(F.lit(0), F.col("width") - 1).cast("array<string>")
    layouts = layouts.select(
        "sheet_id",
        "width",
        (F.col("row_no") + int(header)).alias("start"),
        names.alias("names"),
    )
    return (
        join_sheet_metadata(group_cells_by_row(cells), materialize(layouts, "layouts"))
        .filter("row_no >= start")
        .select("sheet_id", "row_no", "names", dense_cells.alias("cells"))
    )


def _to_dense_array(entries: Column, length: Column) -> Column:
    """Expand sorted ``(col_no, val)`` pairs to a null-padded array of ``length`` values, in linear time."""
    null_value = F.lit(None).cast("string")

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        previous_col_no = F.coalesce(F.get(entries, index - 1)["col_no"], F.lit(-1))
        return F.array_append(
            F.array_repeat(null_value, entry["col_no"] - previous_col_no - 1),
            entry["val"],
        )

    flattened = F.coalesce(
        F.flatten(F.transform(entries, pad_preceding_gap)), F.array()
    )
    padded = F.slice(F.concat(flattened, F.array_repeat(null_value, length)), 1, length)
    return F.when(F.size(entries) == length, entries["val"]).otherwise(padded)


def to_table(records: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Expand the output of :func:`to_records` into string columns after ``sheet_id`` and ``row_no``.

    Columns are named by position from ``names``, or from the header by default. One small job checks that all sheets
    have the same width (with ``names``) or the same header (without); a mismatch raises ``ValueError``.
    """
    layout = (
        F.col("names")
        if names is None
        else F.sequence(F.lit(1), F.size("names")).cast("array<string>")
    )
    layouts = [row[0] for row in records.select(layout).distinct().take(2)]
    if len(layouts) > 1:
        raise ValueError(
            "The sheets do not have the same columns; read them separately"
        )
    inferred_names = layouts[0] if layouts else names or []
    wide_df = records.select(
        "sheet_id",
        "row_no",
        *(F.get("cells", index) for index in range(len(inferred_names))),
    )
    return rename_positional(
        wide_df, ["sheet_id", "row_no", *(inferred_names if names is None else names)]
    )


def profile_columns(
    cells: DataFrame, sheets: DataFrame, skip_rows: Column | int = 0
) -> DataFrame:
    """Return ``header_row``, ``column_name``, ``is_numeric`` and any numeric bounds for each column with a header."""
    header_rows = sheets.select("sheet_id", F.lit(skip_rows).alias("header_row"))
    header_cells = join_row_metadata(
        drop_null_cells(cells), header_rows.withColumnRenamed("header_row", "row_no")
    )
    headers = header_cells.selectExpr(
        "sheet_id", "col_no", "row_no as header_row", "val as column_name"
    )
    numeric_stats = (
        join_sheet_metadata(drop_null_cells(cells), header_rows)
        .filter("row_no > header_row")
        .withColumn("number", to_number(F.col("val")))
        .groupBy("sheet_id", "col_no")
        .agg(
            (F.count("number") == F.count("*")).alias("is_numeric"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        .filter("is_numeric")
    )
    return headers.join(numeric_stats, ["sheet_id", "col_no"], "left").fillna(
        {"is_numeric": False}
    )


def date_reason(name: Column) -> Column:
    """Return why a profiled column probably holds dates: its ``name``, its numeric ``range``, or null if neither."""
    in_range = (F.col("min_value") >= LIKELY_DATE_SERIAL_RANGE[0]) & (
        F.col("max_value") <= LIKELY_DATE_SERIAL_RANGE[1]
    )
    return F.when(is_date_header(name), "name").when(in_range, "range")


def standardize_cells(
    cells: DataFrame, sheets: DataFrame, skip_rows: Column | int = 0, prefix: str = ""
) -> DataFrame:
    """Return the non-null cells below a header, with a cleaned, prefixed ``column_name`` and ``YYYY-MM-DD`` dates.

    Date serials are converted in numeric columns that probably hold dates. Date strings are parsed in a column named
    ``date``.
    """
    name, val = F.col("column_name"), F.col("val")
    column_metadata = (
        profile_columns(cells, sheets, skip_rows)
        .withColumn("column_name", clean_header(name))
        .select(
            "sheet_id",
            "col_no",
            "header_row",
            (F.col("is_numeric") & date_reason(name).isNotNull()).alias(
                "holds_serials"
            ),
            F.when((name == "date") | name.startswith(prefix), name)
            .otherwise(F.concat(F.lit(prefix), name))
            .alias("column_name"),
        )
    )
    date = F.when(F.col("holds_serials"), serial_to_date(val.try_cast("double"))).when(
        name == "date", parse_date(val)
    )
    return (
        join_column_metadata(
            drop_null_cells(cells), materialize(column_metadata, "columns")
        )
        .filter("row_no > header_row")
        .select(
            "sheet_id",
            "row_no",
            "col_no",
            "column_name",
            F.coalesce(date.cast("string"), val).alias("val"),
        )
    )


def parse_column_dates(cells: DataFrame, col_no: int = 0) -> DataFrame:
    """Parse one column's non-null cells into ``date``, with ``read_as`` set to text, serial or unreadable."""
    val = F.col("val")
    read_as = (
        F.when(F.isnotnull("from_text"), "text")
        .when(F.isnotnull("from_serial"), "serial")
        .otherwise("unreadable")
    )
    return (
        drop_null_cells(cells)
        .filter(F.col("col_no") == col_no)
        .withColumns(
            {
                "from_text": parse_date(val),
                "from_serial": serial_to_date(to_number(val)),
            }
        )
        .select(
            "sheet_id",
            "row_no",
            F.coalesce("from_text", "from_serial").alias("date"),
            read_as.alias("read_as"),
        )
    )
