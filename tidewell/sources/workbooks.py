"""Shared helpers for the four workbook sources.

Cells are scanned once, joined to sheet metadata, grouped into rows and materialized, partitioned by source. Each source
then infers one layout per sheet from its own rows. Layouts identify unusable sheets and the columns to extract, and
their measured size determines the strategy for joining them back to the rows.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import grid
from tidewell.operators.columns import with_costly
from tidewell.operators.joins import repartition_if_small
from tidewell.session import materialize
from tidewell.sources.collected import build_problem_rows
from tidewell.sources.tables import read_table


class SheetRows(NamedTuple):
    """Sheets and their rows, which carry sheet metadata and non-null ``cells``. Each sheet also has one null row."""

    sheets: DataFrame
    rows: DataFrame

    def of_source(self, source: str) -> "SheetRows":
        """Filter to one source. Partition pruning skips the other sources' rows."""
        return SheetRows(*(df.filter(F.col("source") == source) for df in self))

    def layouts(self, sheet: str | int | None, *aggregates: Column) -> DataFrame:
        """Materialize ``aggregates`` by ``sheet_id`` and ``file_id`` for sheets with the given name or position."""
        return materialize(
            grid.select_sheets(self.rows, sheet)
            .groupBy("sheet_id", "file_id")
            .agg(*aggregates),
            "layouts",
        )

    def lacking(self, sheet: str | int, problem: str = "no_sheet") -> DataFrame:
        """Return a problem row for each workbook that is missing the given sheet."""
        files = self.sheets.groupBy("file_id").agg(
            F.bool_or(grid.is_sheet(sheet)).alias("has_sheet")
        )
        return report_workbook_errors(files.filter("not has_sheet"), problem)


class Workbooks(NamedTuple):
    """Sheets (``sheet_id, file_id, source, sheet_no, sheet_name``) and their cells."""

    sheets: DataFrame
    cells: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, landing_dir: str) -> "Workbooks":
        """Read the workbook tables from ``landing_dir``."""
        return cls(
            read_table(spark, landing_dir, "workbook_sheets"),
            read_table(spark, landing_dir, "sheet_cells"),
        )

    def gathered(self, sources: Iterable[str]) -> SheetRows:
        """Group the given sources' cells into rows in a single scan and materialize the result."""
        sheets = self.sheets.filter(F.col("source").isin(*sources))
        cells = grid.join_sheet_metadata(grid.drop_null_cells(self.cells), sheets)
        rows = grid.group_cells_by_row(
            repartition_if_small(cells, "row_no"), sheets.columns
        )
        return SheetRows(
            sheets,
            materialize(
                rows.unionByName(sheets, True), "sheet-rows", partition_by="source"
            ),
        )

    def of_source(self, source: str) -> SheetRows:
        """Call :meth:`gathered` for a single source."""
        return self.gathered([source])


def report_workbook_errors(sheets: DataFrame, problem: Column | str) -> DataFrame:
    """Build a workbook-level problem row for each sheet where ``problem`` is not null."""
    return build_problem_rows(sheets, "workbook", "file_id", problem)


def extract_dated_cells(
    rows: DataFrame, layouts: DataFrame, date_parser: Callable[[Column], Column]
) -> DataFrame:
    """Return each selected data cell's ``val``, column ``name`` and row ``date`` (null if unparseable).

    Each layout provides ``header_row`` (data starts below it), ``date_col`` and the ``names`` of the columns to
    extract, in the same format as a row's ``cells``.
    """
    rows_with_layout = grid.join_sheet_metadata(
        rows, layouts.select("sheet_id", "header_row", "date_col", "names")
    )
    return (
        rows_with_layout.filter("row_no > header_row")
        .withColumn("date_text", grid.get_cell_value("cells", F.col("date_col")))
        .transform(with_costly, "date", date_parser(F.col("date_text")))
        .select("*", F.inline("cells"))
        .withColumn("name", grid.get_cell_value("names", F.col("col_no")))
        .filter("col_no <> date_col and name is not null")
    )
