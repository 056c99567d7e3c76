"""Source-agnostic worksheet queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import grid
from tidewell.sources import earnings, rig_counts
from tidewell.sources.farm import extract_farm_indicators
from tidewell.sources.tables import read_table
from tidewell.sources.workbooks import Workbooks


def _title_row_count() -> Column:
    """Return the number of rows above the header for known sheet layouts, defaulting to 0."""
    return (
        F.when(F.col("source") == rig_counts.SOURCE, rig_counts.HEADER_ROW)
        .when(grid.is_sheet(earnings.QUARTERLY_SHEET), earnings.QUARTERLY_HEADER_ROW)
        .otherwise(0)
    )


def sheet_to_records(
    spark: SparkSession,
    folder: str,
    sheet: str | int | None = None,
    skip_rows: int | None = None,
    header: bool = True,
) -> DataFrame:
    """Convert each selected sheet to records, taking column names from its header row by default."""
    sheets_df, cells_df = Workbooks.read(spark, folder)
    rows_to_skip = _title_row_count() if skip_rows is None else skip_rows
    return grid.to_records(
        cells_df, grid.select_sheets(sheets_df, sheet), rows_to_skip, header
    )


def sheet_column_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the numeric columns and likely date columns in each sheet."""
    sheets_df, cells_df = Workbooks.read(spark, folder)
    profile_df = grid.profile_columns(cells_df, sheets_df, _title_row_count())
    return profile_df.drop("header_row").withColumn(
        "date_reason", grid.date_reason(F.col("column_name"))
    )


def sheet_standardize(
    spark: SparkSession, folder: str, prefix: str = "WB_"
) -> DataFrame:
    """Return each sheet's data cells with column names normalized and prefixed, and Excel serial dates converted."""
    sheets_df, cells_df = Workbooks.read(spark, folder)
    return grid.standardize_cells(cells_df, sheets_df, _title_row_count(), prefix)


def sheet_dates_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the first column of each sheet as dates, from either text or Excel serial numbers."""
    return grid.parse_column_dates(read_table(spark, folder, "sheet_cells"))


def farm_indicators_long(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the labelled annual indicators from the farm workbooks in long format, flagging forecast years."""
    return extract_farm_indicators(Workbooks.read(spark, folder))
