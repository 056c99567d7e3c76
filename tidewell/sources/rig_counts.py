"""Weekly rig counts (``baker``): parse a sheet with title rows, a header, and one column per series."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from tidewell.functions.dates import sheet_date
from tidewell.operators.reshape import LONG_COLUMNS, name_series
from tidewell.sources.collected import CollectionResult, parse_numeric_values
from tidewell.sources.workbooks import (
    SheetRows,
    Workbooks,
    extract_dated_cells,
    report_workbook_errors,
)

# The publisher's sheet layout, and the symbol prefix and metric name for the output series.
SOURCE = "baker"
SHEET = "US Oil & Gas Split"
HEADER_ROW = 6
DATE_HEADERS = ("Date", "date")
SYMBOL_PREFIX = "BKR_"
METRIC = "rig_count"


def collect_rig_counts(
    workbooks: Workbooks | SheetRows,
    sheet: str | int = SHEET,
    header_row: int = HEADER_ROW,
    date_formats: Sequence[str] = (),
) -> CollectionResult:
    """Unpivot the sheet to one row per numeric cell under a header, excluding the date and percentage columns.

    Dates may be Excel serial numbers or strings, and ``date_formats`` adds extra formats to try. Rows without a
    parseable date are retained with a null date.
    """
    source_workbooks = workbooks.of_source(SOURCE)
    header_cells = F.filter("cells", lambda cell: ~cell["val"].contains("%"))
    date_col = F.array_min(
        F.filter("names", lambda cell: cell["val"].isin(*DATE_HEADERS))["col_no"]
    )
    layouts = source_workbooks.layouts(
        sheet, F.min(F.when(F.col("row_no") == header_row, header_cells)).alias("names")
    )
    layouts = layouts.withColumns(
        {"header_row": F.lit(header_row), "date_col": date_col}
    )
    cells = extract_dated_cells(
        source_workbooks.rows, layouts, partial(sheet_date, formats=date_formats)
    )
    series_rows = name_series(cells, F.concat(F.lit(SYMBOL_PREFIX), "name"), METRIC)
    problems = source_workbooks.lacking(sheet).union(
        report_workbook_errors(layouts.filter("date_col is null"), "no_date_column")
    )
    return CollectionResult(
        parse_numeric_values(series_rows, F.col("val"), ["file_id", *LONG_COLUMNS]),
        problems,
    )
