"""Request log queries."""

from pyspark.sql import DataFrame, SparkSession

from tidewell.analytics import requests
from tidewell.sources.tables import read_table


def fetch_error_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each failed request by error type, with its retry decision and backoff delay."""
    return requests.classify_errors(read_table(spark, folder, "fetch_log"))


def fetch_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize successful and failed series, retries, and start and end times per run and source."""
    return requests.summarize_runs(read_table(spark, folder, "fetch_log"))


def rate_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each source's requests against its sliding-window rate limit, aggregated by day."""
    return requests.audit_rate_limits(read_table(spark, folder, "fetch_log"))
