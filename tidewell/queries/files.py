"""Queries over stored and landed files."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources import files
from tidewell.sources.landed import csv_cells
from tidewell.sources.tables import read_table
from tidewell.sources.validation import validate_files


def newest_workbook_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest fully downloaded workbook in each source's folder."""
    return files.newest_workbooks(read_table(spark, folder, "stored_files"))


def workbook_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List all stored workbooks with their extension, size and timestamps."""
    return files.inventory(read_table(spark, folder, "stored_files"))


def snapshot_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total size in bytes of the Parquet files in each source's folder."""
    return files.count_snapshot_files(read_table(spark, folder, "stored_files"))


def expired_files(
    spark: SparkSession,
    folder: str,
    now: datetime = datetime(2025, 7, 4),
    retention: timedelta = timedelta(days=7),
    extensions: Sequence[str] | None = files.WORKBOOK_ENDINGS
    + files.UNFINISHED_ENDINGS,
) -> DataFrame:
    """List downloads and temporary files older than the retention period."""
    return files.past_retention(
        read_table(spark, folder, "stored_files"), now, retention, extensions
    )


def csv_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed delimited files into cells with row and column indexes."""
    return csv_cells(read_table(spark, folder, "landed_csv"))


def source_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the columns, numeric values and dates of each landed file."""
    return validate_files(read_table(spark, folder, "landed_csv"))
