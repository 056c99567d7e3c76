"""Hourly request and error counts, updated incrementally from the request log stream.

Log rows may be duplicated or arrive days late, and each request must be counted exactly once. A watermark would drop
late rows, and deduplicating without one would keep every request ID in the state store indefinitely. Processed IDs
are instead stored in a ledger table partitioned by hour. Duplicates of a request fall in the same hour, so each batch
scans only the partitions for its own hours, once. New IDs and their counts are committed atomically, and the counts
are summed on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewell.analytics.requests import error_kind
from tidewell.functions.dates import hour_start, snapshot_id
from tidewell.storage.layers import LayeredTable
from tidewell.streaming.triggers import start

MEASURES = ("requests", "errors", "rate_limited")
# Ledger partition that holds the counts. Every other partition is named after an hour and holds that hour's requests.
COUNTS_PART = "counts"
SCHEMA = (
    "part string, request_id bigint, source string, hour_start timestamp_ntz, "
    "requests bigint, errors bigint, rate_limited bigint"
)


def get_request_ledger(spark: SparkSession, output_folder: str) -> LayeredTable:
    """Return the ledger table maintained by :func:`record_requests`."""

    def sum_measures(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in MEASURES)
        return df.groupBy("part", "request_id", "source", "hour_start").agg(*sum_exprs)

    return LayeredTable(
        spark, f"{output_folder}/hourly", SCHEMA, sum_measures, parted_by="part"
    )


def record_requests(request_log: DataFrame, output_folder: str) -> None:
    """Append a batch's new requests and their counts to the ledger. This operation is idempotent."""
    ledger = get_request_ledger(request_log.sparkSession, output_folder)
    hour = hour_start(F.col("requested_at"))
    error_type = error_kind(F.col("message"))
    requests = request_log.select(
        snapshot_id(hour).alias("part"),
        "request_id",
        "source",
        hour.alias("hour_start"),
        F.lit(1).alias("requests"),
        error_type.isNotNull().cast("int").alias("errors"),
        error_type.eqNullSafe("rate_limit").cast("int").alias("rate_limited"),
    )
    hour_partitions = [
        partition for (partition,) in requests.select("part").distinct().collect()
    ]
    new_requests = requests.distinct().join(
        ledger.stored(hour_partitions), "request_id", "left_anti"
    )
    stack_expr = (
        f"stack(2, part, request_id, '{COUNTS_PART}', null) as (part, request_id)"
    )
    ledger.append(
        new_requests.selectExpr(stack_expr, "source", "hour_start", *MEASURES)
    )


def monitor_requests(
    request_log: DataFrame, output_folder: str, every: str | None = None
) -> StreamingQuery:
    """Update the counts returned by :func:`read_hourly_counts` from a stream of log rows."""
    writer = request_log.writeStream.foreachBatch(
        lambda batch, _batch_id: record_requests(batch, output_folder)
    )
    return start(writer, output_folder, every)


def read_hourly_counts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the counts of requests, errors and rate-limited requests per source and clock hour."""
    return (
        get_request_ledger(spark, output_folder)
        .read([COUNTS_PART])
        .drop("part", "request_id")
    )
