"""Monthly margin balances (``finra``): parse a sheet with a month column and three series mapped by position."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import functions as F

from tidewell.functions.dates import month_end
from tidewell.operators import grid
from tidewell.operators.reshape import LONG_COLUMNS, name_series
from tidewell.sources.collected import CollectionResult, parse_numeric_values
from tidewell.sources.workbooks import (
    SheetRows,
    Workbooks,
    extract_dated_cells,
    report_workbook_errors,
)

# The publisher's sheet layout, with series symbols listed from left to right.
SOURCE = "finra"
MONTH_HEADER = "Year-Month"
SYMBOLS = ["FINRA_Margin_Debt", "FINRA_Free_Credit_Cash", "FINRA_Free_Credit_Margin"]


def collect_margin_statistics(
    workbooks: Workbooks | SheetRows,
    sheet: str | int = 0,
    date_formats: Sequence[str] = (),
) -> CollectionResult:
    """Unpivot the sheet to one row per numeric cell, dated at month end (null if the month cannot be parsed).

    Series are mapped by position, so sheets with an unexpected column count are rejected to avoid mislabelling them.
    """
    source_workbooks = workbooks.of_source(SOURCE)
    month_cols = F.when(
        F.col("row_no") == 0,
        F.filter("cells", lambda cell: cell["val"] == MONTH_HEADER)["col_no"],
    )
    date_col = F.min(F.when(F.size(month_cols) == 1, F.array_min(month_cols))).alias(
        "date_col"
    )
    layouts = source_workbooks.layouts(
        sheet, F.max(F.array_max("cells.col_no")).alias("last_col"), date_col
    )
    has_wrong_width = ~F.col("last_col").eqNullSafe(len(SYMBOLS))
    problem = F.when(has_wrong_width, "wrong_width").when(
        F.isnull("date_col"), "wrong_header"
    )
    header_cells = grid.zip_cells(
        F.array_remove(F.lit(list(range(len(SYMBOLS) + 1))), F.col("date_col")),
        F.lit(SYMBOLS),
    )
    valid_layouts = layouts.filter(problem.isNull()).withColumns(
        {"header_row": F.lit(0), "names": header_cells}
    )
    cells = extract_dated_cells(
        source_workbooks.rows, valid_layouts, partial(month_end, formats=date_formats)
    )
    parsed = parse_numeric_values(
        name_series(cells, F.col("name"), "value"),
        F.col("val"),
        ["file_id", *LONG_COLUMNS],
    )
    return CollectionResult(
        parsed,
        source_workbooks.lacking(sheet).union(report_workbook_errors(layouts, problem)),
    )
