"""Queries that run a streaming job over all available input and return its sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.plans.months import month_store
from tidewell.queries.settings import AS_OF
from tidewell.session import work_folder
from tidewell.sources.tables import stream_table
from tidewell.streaming import arrivals, monitor, upserts


def stream_new_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest delimited files as they arrive and return the resulting long-format table."""
    output_folder = work_folder(spark, "ingest")
    arrivals.ingest_files(stream_table(spark, folder, "landed_csv"), output_folder)
    return arrivals.read_ingested_lines(spark, output_folder)


def stream_workbook_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Register fully downloaded workbooks and return them with their sheet and non-null cell counts."""
    output_folder = work_folder(spark, "register")
    arrivals.register_workbooks(
        stream_table(spark, folder, "stored_files"), folder, output_folder
    )
    return arrivals.read_registered_workbooks(spark, output_folder)


def stream_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh monthly partitions from streamed volume pages and return row counts and totals per month and metric."""
    output_folder = work_folder(spark, "volume")
    upserts.stream_monthly_volumes(
        stream_table(spark, folder, "volume_pages"), output_folder, AS_OF
    )
    return (
        month_store(spark, output_folder)
        .read()
        .groupBy("report_year", "report_month", "metric", "page_id")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("total"))
    )


def stream_observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all streamed economic observations and revisions, and return the current values."""
    output_folder = work_folder(spark, "observations")
    upserts.upsert_observations(
        stream_table(spark, folder, "econ_observations"), output_folder
    )
    return upserts.get_current_values_table(spark, output_folder).read()


def stream_fetch_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, failed and rate-limited requests in the streamed log per source and hourly window."""
    output_folder = work_folder(spark, "requests")
    monitor.monitor_requests(stream_table(spark, folder, "fetch_log"), output_folder)
    return monitor.read_hourly_counts(spark, output_folder)
