"""Queries that write to a data store and return its resulting contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.dates import format_snapshot_id, timestamp_ntz_literal
from tidewell.plans.export import export_months, read_export
from tidewell.plans.loading import upload_file
from tidewell.plans.merging import (
    upsert_points,
    open_point_table,
    get_latest_fetched_points,
    read_snapshot_points,
)
from tidewell.plans.months import month_store, refresh_months
from tidewell.plans.refining import refine_lake
from tidewell.queries.settings import AS_OF, RUN_STAMP
from tidewell.session import work_folder
from tidewell.sources import catalog
from tidewell.sources.tables import read_table, table_path
from tidewell.storage.snapshots import SnapshotStore
from tidewell.storage.warehouse import Warehouse


def snapshot_archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the lake, partitioned by source and snapshot, and list the archived versions."""
    archive = SnapshotStore(spark, work_folder(spark, "archive"))
    archive.save_all(read_table(spark, folder, "snapshot_rows"))
    return archive.versions()


def warehouse_fact_load(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Load the lake into a new fact table in two batches: snapshots before ``cutoff``, then the rest."""
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    input_path = table_path(folder, "snapshot_rows")
    before_cutoff = f"snapshot_at < timestamp_ntz'{cutoff}'"
    upload_file(spark, input_path, warehouse, "earlier", only=before_cutoff)
    upload_file(spark, input_path, warehouse, "later", only=f"not {before_cutoff}")
    return warehouse.facts.read()


def warehouse_symbols_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalog into a new symbols table."""
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    catalog_df = catalog.read_catalog(
        spark, table_path(folder, catalog.TABLE), allow_empty=True
    )
    warehouse.load_symbols(
        catalog.with_standard_columns(catalog_df), format_snapshot_id(RUN_STAMP)
    )
    return warehouse.symbols.read()


def observation_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest economic snapshot, upsert newly fetched observations, and return each row's merge action."""
    target_table = open_point_table(spark, work_folder(spark, "points"))
    upsert_points(
        target_table,
        read_snapshot_points(read_table(spark, folder, "snapshot_rows"), "fred"),
    )
    return upsert_points(
        target_table,
        get_latest_fetched_points(read_table(spark, folder, "econ_observations")),
    )


def options_volume_month_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 6, 20)
) -> DataFrame:
    """Load monthly partitions from pages fetched before ``cutoff``, then refresh them from the remaining pages."""
    output_folder = work_folder(spark, "volume")
    pages_df = read_table(spark, folder, "volume_pages")
    before_cutoff = F.col("fetched_at") < timestamp_ntz_literal(cutoff)
    refresh_months(pages_df.filter(before_cutoff), output_folder, AS_OF, stamp=cutoff)
    refresh_months(
        pages_df.filter(~before_cutoff), output_folder, AS_OF, stamp=RUN_STAMP
    )
    return month_store(spark, output_folder).read().drop("fetched_at")


def lake_layers_run(
    spark: SparkSession,
    folder: str,
    average_points: int = 12,
    smoothing_points: int = 13,
) -> DataFrame:
    """Build the clean and feature layers from the raw lake data, and return the feature layer."""
    output_folder = work_folder(spark, "layers")
    raw_df = read_table(spark, folder, "snapshot_rows")
    return refine_lake(
        raw_df,
        f"{output_folder}/clean",
        f"{output_folder}/features",
        average_points,
        smoothing_points,
    )


def lake_csv_export(
    spark: SparkSession, folder: str, sources: str | None = None
) -> DataFrame:
    """Export each source's latest snapshot as one plain CSV file per month, and read the files back."""
    export_folder = work_folder(spark, "export")
    export_months(read_table(spark, folder, "snapshot_rows"), export_folder, sources)
    return read_export(spark, export_folder)
