"""Farm sector indicators (``usda``): parse a sheet with one column per year and one labelled row per indicator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.dates import year_start
from tidewell.functions.text import trim_whitespace
from tidewell.operators import grid
from tidewell.operators.reshape import LONG_COLUMNS, name_series
from tidewell.sources.collected import (
    CollectionResult,
    select_valid_rows,
    parse_numeric_values,
)
from tidewell.sources.workbooks import SheetRows, Workbooks, report_workbook_errors

# The publisher's sheet layout and the default indicator to collect.
SOURCE = "usda"
SHEET = "Sheet1"
FORECAST_SUFFIX = "F"
NET_INCOME_PATTERN = r"net\s+farm\s+income"
NET_INCOME_SYMBOL = "USDA_NET_FARM_INCOME"


def collect_farm_income(
    workbooks: Workbooks | SheetRows,
    sheet: str | int = SHEET,
    pattern: str = NET_INCOME_PATTERN,
    symbol: str = NET_INCOME_SYMBOL,
    exclude: str | None = None,
) -> CollectionResult:
    """Extract an annual series, dated January 1, from each sheet's first row matching ``pattern`` but not ``exclude``."""
    source_workbooks = workbooks.of_source(SOURCE)
    years = grid.extract_year_tokens(grid.find_year_header()["cells"]).alias("years")
    layouts = source_workbooks.layouts(
        sheet, years, grid.find_metric_row(pattern, exclude)["cells"].alias("cells")
    )
    parsed = parse_numeric_values(
        name_series(_unpivot_year_columns(layouts), symbol, "value"),
        F.col("val"),
        ["file_id", *LONG_COLUMNS],
    )
    problem = F.when(F.isnull("years"), "no_year_header").when(
        F.isnull("cells"), "no_metric_row"
    )
    return CollectionResult(
        parsed,
        source_workbooks.lacking(sheet).union(report_workbook_errors(layouts, problem)),
    )


def extract_farm_indicators(workbooks: Workbooks | SheetRows) -> DataFrame:
    """Extract all numeric cells below each farm sheet's year header, with their row label and a forecast flag."""
    source_workbooks = workbooks.of_source(SOURCE)
    header = grid.find_year_header()
    years = grid.extract_year_tokens(header["cells"]).alias("years")
    layouts = source_workbooks.layouts(
        None, header["row_no"].alias("header_row"), years
    )
    indicator_rows = (
        grid.join_sheet_metadata(source_workbooks.rows, layouts.drop("file_id"))
        .withColumn("label", trim_whitespace(grid.get_cell_value("cells", 0)))
        .filter("row_no > header_row and label is not null")
    )
    cells = _unpivot_year_columns(indicator_rows).withColumn(
        "is_forecast", F.col("token").endswith(FORECAST_SUFFIX)
    )
    output_cols = [
        "sheet_id",
        "row_no",
        "col_no",
        "label",
        "date",
        "is_forecast",
        "value",
    ]
    return select_valid_rows(parse_numeric_values(cells, F.col("val"), output_cols))


def _unpivot_year_columns(rows: DataFrame) -> DataFrame:
    """Explode ``cells``, keep those in a ``years`` column, and add the year's ``token`` and start date."""
    return (
        rows.select("*", F.inline("cells"))
        .withColumn("token", grid.get_cell_value("years", F.col("col_no")))
        .filter("token is not null")
        .withColumn("date", year_start(F.substring("token", 1, 4).cast("int")))
    )
