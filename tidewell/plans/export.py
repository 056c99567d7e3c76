"""Export the lake's latest data as monthly CSV files, ``SOURCE/YYYY/YYYY_MM.csv``."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analytics.revisions import latest_snapshots
from tidewell.functions.numbers import nan_to_null
from tidewell.functions.text import full_match
from tidewell.functions.urls import percent_decode
from tidewell.session import literal_table, run_concurrently
from tidewell.sources.names import filter_sources
from tidewell.storage.folders import Folders
from tidewell.storage.named_files import CSV_OPTIONS, publish_csv
from tidewell.storage.snapshots import SnapshotStore

COLUMNS = ("date", "symbol", "metric", "value")
SCHEMA = "date date, symbol string, metric string, value double"


def quarantine_store(spark: SparkSession, export_folder: str) -> SnapshotStore:
    """Return the Parquet store for rows of exported snapshots that have a null date."""
    return SnapshotStore(spark, f"{export_folder}/_quarantine")


def export_months(
    lake: DataFrame, export_folder: str, sources: str | None = None
) -> list[str]:
    """Export the latest snapshot of the given sources (all by default) and return the file names.

    Missing values are written as empty fields, and rows with a null date are quarantined. Rows are sorted, so the
    output is deterministic. A later export overwrites each file in full. Files are never deleted: if an exported
    source no longer has rows in a month, that month's file is truncated to its header.
    """
    spark = lake.sparkSession
    folders = Folders(spark, export_folder)
    latest_df = latest_snapshots(filter_sources(lake, sources))
    path_parts = _source_folder_name(F.col("source")), F.year("date"), F.month("date")
    relative_path = F.format_string("%1$s/%2$04d/%2$04d_%3$02d.csv", *path_parts)
    dated_df = latest_df.filter("date is not null").withColumn(
        "value", nan_to_null(F.col("value"))
    )
    file_names, _ = run_concurrently(
        spark,
        partial(publish_csv, dated_df, folders, relative_path, COLUMNS),
        partial(
            quarantine_store(spark, export_folder).save_all,
            latest_df.filter("date is null"),
        ),
    )
    exported_sources = {name.partition("/")[0] for name in file_names}
    for path in set(_list_month_files(folders)).difference(
        f"{folders.root}/{name}" for name in file_names
    ):
        if path.split("/")[-3] in exported_sources:
            folders.write_text(path, ",".join(COLUMNS) + "\n")
    return file_names


def read_export(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read the exported CSV files, adding each record's relative file path as ``month_file``."""
    if not _list_month_files(Folders(spark, export_folder)):
        return literal_table(spark, [], f"month_file string, {SCHEMA}")
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    month_file = percent_decode(
        F.substring_index("_metadata.file_path", "/", -3)
    ).alias("month_file")
    return (
        reader.csv(export_folder, SCHEMA)
        .select(month_file, *COLUMNS)
        .fillna("", ["symbol", "metric"])
    )


def _list_month_files(folders: Folders) -> list[str]:
    year_glob = "[0-9]" * 4
    return folders.glob(f"{folders.root}/*/{year_glob}/{year_glob}_[01][0-9].csv")


def _source_folder_name(source: Column) -> Column:
    """Return the source as a folder name, hex-encoded if it is empty, would be hidden or is unsafe in a path."""
    is_safe = full_match(source, r"(?![._])[^/\\:\p{Cntrl}]+")
    return F.when(is_safe, source).otherwise(F.concat(F.lit("0x"), F.hex(source)))
