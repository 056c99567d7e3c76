"""Schemas and readers for the landing tables. Each is a Parquet file or directory at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tidewell.storage.folders import Folders

SCHEMAS = {
    # Manually maintained list of series to collect.
    "symbol_catalog": (
        "symbol string, source string, description string, label_y string, float_expense_ratio double, "
        "date_series_start string, date_series_end string"
    ),
    # Fetched economic series, daily prices and energy series.
    "econ_observations": "series_id string, date date, value double, fetched_at timestamp_ntz",
    "price_bars": (
        "symbol string, date timestamp_ntz, open double, high double, low double, close double, volume bigint, "
        "dividends double, fetched_at timestamp_ntz"
    ),
    "energy_responses": (
        "response_id bigint, series_id string, fetched_at timestamp_ntz, "
        "header array<struct<name: string, dtype: string>>, records array<array<string>>"
    ),
    # Downloaded workbooks.
    "workbook_sheets": "sheet_id bigint, file_id bigint, source string, sheet_no int, sheet_name string",
    "sheet_cells": "sheet_id bigint, row_no int, col_no int, val string",
    # Scraped web pages.
    "volume_pages": "page_id bigint, report_year int, report_month int, fetched_at timestamp_ntz, html string",
    "download_pages": "page_id bigint, source string, url string, fetched_at timestamp_ntz, html string",
    # Raw delimited files, and a file listing of the raw data directories.
    "landed_csv": "drop_id bigint, source string, file_name string, landed_at timestamp_ntz, body string",
    "stored_files": (
        "file_id bigint, source string, file_name string, size_bytes bigint, created_at timestamp_ntz, "
        "modified_at timestamp_ntz"
    ),
    # One row per request to a source.
    "fetch_log": (
        "request_id bigint, run_id bigint, source string, identifier string, attempt int, "
        "requested_at timestamp_ntz, message string"
    ),
    # Data lake snapshots written by previous runs.
    "snapshot_rows": (
        "symbol string, source string, metric string, date date, value double, volume double, open double, "
        "high double, low double, snapshot_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a landing table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_vendor_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema, appending any extra columns found in its files."""
    path = table_path(folder, name)
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    extra_fields = (
        field
        for field in read_merged_schema(spark, path)
        if field.name.lower() not in declared_schema.names
    )
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def read_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of the Parquet files at ``path``. Runs a Spark job to read the file footers."""
    return spark.read.parquet(path, mergeSchema=True).schema


def with_declared_types(fields: Iterable[StructField], name: str) -> StructType:
    """Build a schema from ``fields``, substituting the declared field wherever table ``name`` defines one."""
    declared_fields = {field.name: field for field in StructType.fromDDL(SCHEMAS[name])}
    return StructType(
        [declared_fields.get(field.name.lower(), field) for field in fields]
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a landing table as a Parquet file stream with its declared schema."""
    path = table_path(folder, name)
    if not Folders(spark, path).exists(path):
        raise FileNotFoundError(f"There is no landed table at {path}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source only accepts directories and globs; the braces form a glob that also matches a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
