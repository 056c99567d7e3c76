"""Request log analytics: error classification, run summaries and rate limit audits."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.dates import truncate_to_day
from tidewell.functions.text import contains_any, lookup_value

# Lowercase substrings used to classify error messages.
RATE_LIMIT_PHRASES = ("too many requests", "429", "rate limit")
CLIENT_ERROR_PHRASES = ("bad request", "400", "not found", "404", "unauthorized", "401")

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
BUCKET_MICROS = 5 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


class RateLimit(NamedTuple):
    """The maximum number of ``requests`` allowed in any sliding window of length ``seconds``."""

    requests: int
    seconds: int


# Published rate limits for each source.
RATE_LIMITS = {"fred": RateLimit(120, 60), "eia": RateLimit(5000, 3600)}
DEFAULT_RATE_LIMIT = RateLimit(60, 60)


def error_kind(message: Column) -> Column:
    """Classify an error message as ``rate_limit``, ``client_error`` or ``other``, in that order of precedence.

    Return null for a successful request, whose message is null.
    """
    text = F.lower(message)
    return (
        F.when(contains_any(text, RATE_LIMIT_PHRASES), "rate_limit")
        .when(contains_any(text, CLIENT_ERROR_PHRASES), "client_error")
        .when(message.isNotNull(), "other")
    )


def classify_errors(
    request_log: DataFrame, max_attempts: int = 3, base_wait_seconds: int = 30
) -> DataFrame:
    """Return the error kind, retry flag and exponential backoff delay for each failed request."""
    should_retry = (F.col("error_kind") != "client_error") & (
        F.col("attempt") < max_attempts - 1
    )
    backoff_seconds = F.when(
        should_retry, F.pow(2.0, "attempt") * base_wait_seconds
    ).cast("int")
    return (
        request_log.filter("message is not null")
        .withColumn("error_kind", error_kind(F.col("message")))
        .select(
            "request_id",
            "error_kind",
            should_retry.alias("retry"),
            backoff_seconds.alias("wait_seconds"),
        )
        .distinct()
    )


def summarize_runs(request_log: DataFrame) -> DataFrame:
    """Summarize requests, retries, succeeded and failed identifiers, and the time range per run and source.

    An identifier counts as succeeded if at least one of its requests succeeded.
    """
    return (
        request_log.selectExpr(
            "request_id",
            "run_id",
            "source",
            "identifier",
            "attempt",
            "requested_at",
            "message is null as ok",
        )
        .distinct()
        .groupBy("run_id", "source", "identifier")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("attempt") > 0).alias("retries"),
            F.bool_or("ok").alias("ok"),
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
        )
        .groupBy("run_id", "source")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("retries").alias("retries"),
            F.count_if("ok").alias("succeeded"),
            F.count_if(~F.col("ok")).alias("failed"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )


def _compute_load_deltas(request_log: DataFrame, window_seconds: Column) -> DataFrame:
    """Compute each source's load delta (``step``) per ``instant``, in microseconds since the start of ``request_date``.

    A request adds 1 when it is made and subtracts 1 when it leaves the window. A request still in the window at
    midnight is added again on the next day, so each day's running sum can start from zero.
    """
    requested_at = F.col("requested_at")
    offset_micros = (
        (requested_at - truncate_to_day(requested_at)) * MICROS_PER_SECOND
    ).cast("bigint")
    return (
        request_log.select("request_id", "source", "requested_at")
        .distinct()
        .select(
            "source",
            requested_at.cast("date").alias("day"),
            offset_micros.alias("made"),
        )
        .withColumn(
            "leaves", F.col("made") + window_seconds.cast("bigint") * MICROS_PER_SECOND
        )
        .selectExpr(
            "source",
            f"""stack(3,
                day, made, 1, 1,
                date_add(day, int(leaves div {MICROS_PER_DAY})), leaves % {MICROS_PER_DAY}, -1, 0,
                if(leaves >= {MICROS_PER_DAY}, date_add(day, 1), null), 0L, 1, 0
            ) as (request_date, instant, step, requests)""",
        )
        .withColumn("slice_no", F.expr(f"instant div {BUCKET_MICROS}"))
        .filter(
            "source is not null and request_date is not null and slice_no is not null"
        )
        .groupBy("source", "request_date", "slice_no", "instant")
        .agg(F.sum("step").alias("step"), F.sum("requests").alias("requests"))
    )


def compute_request_loads(request_log: DataFrame, window_seconds: Column) -> DataFrame:
    """Compute ``load``, the request count in the trailing window, for each source and instant with ``requests``.

    A sliding window partitioned by source would put that source's entire log in one task. Instead, the load is a
    running sum of deltas within time buckets of a few seconds, plus the total of the day's earlier buckets. This
    bounds each window partition to the distinct instants of one bucket, or the buckets of one day.
    """
    deltas = _compute_load_deltas(request_log, window_seconds)
    bucket_keys = ["source", "request_date", "slice_no"]
    day_window = Window.partitionBy("source", "request_date").orderBy("slice_no")
    bucket_start_loads = (
        deltas.groupBy(*bucket_keys)
        .agg(F.sum("step").alias("step"), F.sum("requests").alias("requests"))
        .withColumn(
            "carried",
            F.zeroifnull(
                F.sum("step").over(
                    day_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
        )
        .filter("requests > 0")
        .select(*bucket_keys, "carried")
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deltas.withColumn("within", F.sum("step").over(bucket_window))
        .filter("requests > 0")
        .join(bucket_start_loads, bucket_keys)
        .selectExpr(
            "source", "request_date", "instant", "requests", "carried + within as load"
        )
    )


def audit_rate_limits(
    request_log: DataFrame,
    limits: Mapping[str, RateLimit] = RATE_LIMITS,
    default: RateLimit = DEFAULT_RATE_LIMIT,
) -> DataFrame:
    """Return the request count, peak load and number of requests over the rate limit per source and day."""
    if not all(
        0 < limit.seconds * MICROS_PER_SECOND <= MICROS_PER_DAY
        for limit in (default, *limits.values())
    ):
        raise ValueError(
            "A rate limit's window must be from one second to one day long"
        )
    source = F.col("source")
    window_seconds = lookup_value(
        source, {name: limit.seconds for name, limit in limits.items()}, default.seconds
    )
    max_requests = lookup_value(
        source,
        {name: limit.requests for name, limit in limits.items()},
        default.requests,
    )
    return (
        compute_request_loads(request_log, window_seconds)
        .groupBy("source", "request_date")
        .agg(
            F.sum("requests").alias("requests"),
            F.max("load").alias("peak_load"),
            F.sum(
                F.when(F.col("load") > max_requests, F.col("requests")).otherwise(0)
            ).alias("over_limit"),
        )
    )
