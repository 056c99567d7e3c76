"""Joins and repartitioning that keep tasks balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.columns import column

# A key with more rows than this is salted across several tasks.
ROWS_PER_TASK = 1_000_000
# An input below this compressed size fits in one task, regardless of key skew.
BYTES_PER_TASK = 32 << 20
# Target uncompressed bytes per sort task.
SORTED_BYTES_PER_TASK = 256 << 20
# Maximum number of key rows to broadcast or inline into a query plan.
MAX_LISTED_KEYS = 100_000
# Maximum uncompressed broadcast size, and the size estimate up to which measuring is skipped.
MAX_BROADCAST_BYTES = 64 << 20
TINY_ESTIMATE_BYTES = 256 << 10

_VARYING_TYPES = ("string", "binary", "array", "map", "struct")


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of a DataFrame's input files and literal rows without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def measure_uncompressed_bytes(rows: DataFrame) -> int:
    """Return the approximate uncompressed in-memory size of the rows. Runs one aggregation job."""
    var_length_cols = [
        column(name).cast("string")
        for name, dtype in rows.dtypes
        if dtype.startswith(_VARYING_TYPES)
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in var_length_cols),
        F.lit(8 + 8 * len(rows.columns)),
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast.

    The optimizer's estimate must be within ``spark.sql.autoBroadcastJoinThreshold``. That estimate ignores compression
    and exploded arrays, so unless it is tiny the uncompressed size is measured as well.
    """
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if (
        estimated_bytes
        > rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return False
    return (
        estimated_bytes <= TINY_ESTIMATE_BYTES
        or measure_uncompressed_bytes(rows) <= MAX_BROADCAST_BYTES
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, handling any table size or key skew.

    A small enough lookup is broadcast to avoid shuffling the fact table. A larger one uses :func:`join_salted`, unless
    the fact table is too small to need salting. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if estimate_input_bytes(facts) < BYTES_PER_TASK:
        return facts.join(lookup, list(on), how)
    return join_salted(facts, lookup, on, spread_by, how, ROWS_PER_TASK)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
    rows_per_task: int,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key into buckets of about ``rows_per_task`` fact rows.

    One pre-aggregated pass over the join keys finds the hot keys. The salt is a hash of ``spread_by`` and the input
    partition ID, which can split even exact duplicates and does not depend on row order, so a retried task assigns the
    same salts. Only the hot keys' lookup rows are replicated. Any other key is joined in a single bucket, so the
    result never depends on which keys are listed as hot.
    """
    keys = list(on)
    hot_keys = F.broadcast(
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_task).cast("int").alias("_parts"))
        .filter("_parts > 1")
        .orderBy(F.desc("_parts"), *keys)
        .limit(MAX_LISTED_KEYS)
    )
    buckets = F.coalesce("_parts", F.lit(1))
    hashed = facts.withColumn("_part", F.hash(*spread_by, F.spark_partition_id()))
    salted = hashed.join(hot_keys, keys, "left").withColumn(
        "_part", F.pmod("_part", buckets)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )


def inline_if_small(keys: DataFrame, max_rows: int = MAX_LISTED_KEYS) -> DataFrame:
    """Eagerly evaluate a table of keys and inline it into the query plan as literals if it has at most ``max_rows``.

    The optimizer assumes that an aggregate of a large table is also large. Inlining exposes its true size, so
    :func:`join_lookup` can broadcast it and avoid shuffling the large side. A larger table is returned unchanged.
    """
    arrow_table = keys.limit(max_rows + 1).toArrow()
    return (
        keys.sparkSession.createDataFrame(arrow_table, keys.schema)
        if arrow_table.num_rows <= max_rows
        else keys
    )


def repartition_if_small(documents: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    A small input may be a single Parquet row group, which one task would have to parse alone. A larger input already
    has enough splits and is not shuffled.
    """
    if estimate_input_bytes(documents) < 8 * BYTES_PER_TASK:
        return documents.repartition(
            documents.sparkSession.sparkContext.defaultParallelism, key
        )
    return documents


def sort_with_range_partitioning(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort globally by ``order``, deriving the partition count from the uncompressed size. Runs one aggregation job.

    ``orderBy`` creates at most ``spark.sql.shuffle.partitions`` partitions and coalesces them by compressed size, so
    partitions grow with the input. An explicit partition count is neither capped nor coalesced. Spark chooses the
    count only when the data fits in one task, which keeps a small table in few files.
    """
    num_tasks = math.ceil(measure_uncompressed_bytes(rows) / SORTED_BYTES_PER_TASK)
    if num_tasks > 1:
        partitioned = rows.repartitionByRange(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *order
        )
    else:
        partitioned = rows.repartitionByRange(*order)
    return partitioned.sortWithinPartitions(*order)


def merge_on_date(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("date",)
) -> DataFrame:
    """Full outer join two wide tables, keeping dates that appear in only one of them."""
    return left.join(right, list(keys), "full")
