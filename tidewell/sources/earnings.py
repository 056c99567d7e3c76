"""Index earnings (``sp500``): parse the quarterly and estimates sheets, mapping columns to metrics by position."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import parse_date
from tidewell.operators import grid
from tidewell.operators.columns import with_costly
from tidewell.operators.reshape import (
    LONG_COLUMNS,
    keep_metrics,
    name_series,
    union_tables,
)
from tidewell.session import materialize
from tidewell.sources.collected import CollectionResult, parse_numeric_values
from tidewell.sources.workbooks import (
    SheetRows,
    Workbooks,
    extract_dated_cells,
    report_workbook_errors,
)

SOURCE = "sp500"
SYMBOL_PREFIX = "SP500_"

# The publisher's two sheet layouts, with columns listed from left to right.
QUARTERLY_SHEET = "QUARTERLY DATA"
QUARTERLY_HEADER_ROW = 5
QUARTERLY_COLUMNS = [
    "date",
    "op_earnings_per_share",
    "ar_earnings_per_share",
    "cash_dividends_per_share",
    "sales_per_share",
    "book_value_per_share",
    "capex_per_share",
    "price",
    "divisor",
]
ESTIMATES_SHEET = "ESTIMATES&PEs"
ESTIMATES_ANCHOR = "ACTUALS"
ESTIMATES_COLUMNS = [
    "date",
    "price",
    "op_earnings_per_share",
    "ar_earnings_per_share",
    "op_earnings_pe",
    "ar_earnings_pe",
    "op_earnings_ttm",
    "ar_earnings_ttm",
]
EXCLUDED_COLUMNS = {"price", "divisor"}


def collect_index_earnings(
    workbooks: Workbooks | SheetRows,
    symbol_prefix: str = SYMBOL_PREFIX,
    date_formats: Sequence[str] = (),
) -> CollectionResult:
    """Unpivot both sheets to one row per numeric cell, tagged with ``sheet_name``. Shared metrics appear twice.

    Quarterly rows without a parseable date are retained with a null date. On the estimates sheet, such rows are
    notes and are dropped. If one sheet is invalid, the other is still processed.
    """
    source_workbooks = workbooks.of_source(SOURCE)
    date_parser = partial(parse_date, formats=date_formats)
    rows = source_workbooks.rows.filter(
        F.col("sheet_name").isin(QUARTERLY_SHEET, ESTIMATES_SHEET)
    )
    profiles = _profile_sheets(rows, date_parser)
    layouts = (
        _quarterly_layouts(profiles)
        .unionByName(_estimates_layouts(profiles))
        .withColumn("date_col", F.lit(0))
    )
    cells = (
        extract_dated_cells(rows, layouts.filter("problem is null"), date_parser)
        .filter(F.isnotnull("date") | (F.col("sheet_name") == QUARTERLY_SHEET))
        .transform(name_series, F.concat(F.lit(symbol_prefix), "name"), F.col("name"))
        .transform(
            keep_metrics,
            sorted({*QUARTERLY_COLUMNS, *ESTIMATES_COLUMNS} - EXCLUDED_COLUMNS),
        )
    )
    problems = [
        source_workbooks.lacking(QUARTERLY_SHEET, "no_quarterly_sheet"),
        source_workbooks.lacking(ESTIMATES_SHEET, "no_estimates_sheet"),
        report_workbook_errors(layouts, F.col("problem")),
    ]
    parsed = parse_numeric_values(
        cells, F.col("val"), ["file_id", "sheet_name", *LONG_COLUMNS]
    )
    return CollectionResult(parsed, union_tables(problems))


def _profile_sheets(
    rows: DataFrame, date_parser: Callable[[Column], Column]
) -> DataFrame:
    """Compute each sheet's ``width``, ``anchor_row`` and ``col_nos`` in a single pass.

    ``col_nos`` lists the columns populated in dated rows below the anchor.
    """
    is_dated = (
        grid.is_sheet(ESTIMATES_SHEET)
        & date_parser(grid.get_cell_value("cells", 0)).isNotNull()
    )
    cols_below_anchor = F.filter(
        "columns", lambda column: column["last_dated_row"] > F.col("anchor_row")
    )
    profiles = (
        with_costly(rows, "dated_row", F.when(is_dated, F.col("row_no")))
        .select("*", F.inline_outer("cells"))
        .groupBy("sheet_id", "file_id", "sheet_name", "col_no")
        .agg(
            grid.anchor_row(ESTIMATES_ANCHOR),
            F.max("dated_row").alias("last_dated_row"),
        )
        .groupBy("sheet_id", "file_id", "sheet_name")
        .agg(
            grid.width(),
            F.min("anchor_row").alias("anchor_row"),
            F.sort_array(F.collect_list(F.struct("col_no", "last_dated_row"))).alias(
                "columns"
            ),
        )
    )
    return materialize(
        profiles.withColumn("col_nos", cols_below_anchor["col_no"]).drop("columns"),
        "layouts",
    )


def _quarterly_layouts(profiles: DataFrame) -> DataFrame:
    """Build the layouts for quarterly sheets, which must have exactly nine columns."""
    expected_width = len(QUARTERLY_COLUMNS)
    return grid.select_sheets(profiles, QUARTERLY_SHEET).withColumns(
        {
            "header_row": F.lit(QUARTERLY_HEADER_ROW),
            "names": grid.zip_cells(
                F.lit(list(range(expected_width))), F.lit(QUARTERLY_COLUMNS)
            ),
            "problem": F.when(
                ~F.col("width").eqNullSafe(expected_width), "quarterly_wrong_width"
            ),
        }
    )


def _estimates_layouts(profiles: DataFrame) -> DataFrame:
    """Build the layouts for estimates sheets.

    These sheets have empty spacer columns, so only columns populated in a dated row below the anchor are mapped.
    """
    problem = (
        F.when(F.isnull("anchor_row"), "estimates_no_anchor")
        .when(F.size("col_nos") == 0, "estimates_no_dated_rows")
        .when(F.size("col_nos") > len(ESTIMATES_COLUMNS), "estimates_too_wide")
    )
    header_cells = grid.zip_cells(F.col("col_nos"), F.lit(ESTIMATES_COLUMNS))
    return grid.select_sheets(profiles, ESTIMATES_SHEET).withColumns(
        {"header_row": F.col("anchor_row"), "names": header_cells, "problem": problem}
    )
