"""Helpers for running vectorized code on DataFrames and for bounded sampling, selection and counting."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.llm.arrays import (
    SLICE_BYTES,
    THIN_SLICE_BYTES,
    find_run_starts,
    iter_slices,
)
from tidewell.session import literal_table, register_modules_by_value

register_modules_by_value(__name__)

# Maximum number of 64-bit IDs to broadcast; larger tables use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000
# Maximum number of classes a model can be trained on.
MAX_CLASSES = 512
# Results of small groups are buffered and returned to Spark in batches of about this many rows.
RESULT_BATCH_ROWS = 20_000
# Spark defaults to 64 MB, and both the JVM and Python hold several off-heap copies of each batch.
BATCH_LIMIT = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

Columns = Mapping[str, np.ndarray | pa.Array | list]


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on row slices holding about ``size`` bytes of the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0], size)
        ]
        _release_memory()
        return pa.concat_arrays(results or [func(*columns)])

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices with about ``size`` bytes of ``text``. Each call may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], size):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
                _release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def iter_sub_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into sub-batches, for memory-intensive operations whose results are best emitted together."""
    return (
        batch[row_slice] for row_slice in iter_slices(batch["text"], THIN_SLICE_BYTES)
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group like ``applyInArrow``, but transfer many small groups per Arrow batch.

    Grouping keys must be non-null integers. The caller must ensure that every group has a bounded size.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_rows, buffered_bytes = [], 0, 0
        for group in _iter_groups(batches, keys):
            results.append(pa.RecordBatch.from_pydict(func(group), arrow_schema))
            buffered_rows += results[-1].num_rows + 1
            buffered_bytes += results[-1].get_total_buffer_size()
            if buffered_rows >= RESULT_BATCH_ROWS or buffered_bytes >= SLICE_BYTES:
                yield pa.concat_batches(results)
                results, buffered_rows, buffered_bytes = [], 0, 0
        if results:
            yield pa.concat_batches(results)
        _release_memory()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    for name, value in BATCH_LIMIT.items():
        spark.conf.set(name, spark.conf.get(name, value))


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and Arrow and glibc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(0)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per key."""
    chunks, current_key = [], None
    for batch in batches:
        key_values = np.rec.fromarrays([batch[key].to_numpy() for key in keys])
        starts = find_run_starts(key_values).tolist()
        for key, start, end in zip(
            key_values[starts].tolist(), starts, [*starts[1:], len(key_values)]
        ):
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, end - start))
            current_key = key
    if chunks:
        yield pa.concat_batches(chunks)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow ID table and add a broadcast hint if it is small, so that joins avoid shuffling the text."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def count_required_parts(total: Column, max_part_size: int) -> Column:
    """Return the number of parts needed to hold ``total`` items with at most ``max_part_size`` each."""
    return F.ceil(total / max_part_size).cast("int")


def count_by_label(examples_df: DataFrame) -> dict:
    """Return row counts per ``label``, largest first. Raise ``ValueError`` for more than ``MAX_CLASSES`` labels."""
    counts = (
        examples_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"The examples have more than {MAX_CLASSES} different labels")
    return dict(counts)


def stratified_sample(df: DataFrame, class_sizes: Mapping, per_class: int) -> DataFrame:
    """Sample about ``per_class`` distinct rows per label by hashing ``doc_id``, keeping smaller classes in full.

    The sample is capped at ``per_class`` times the number of labels and does not depend on partitioning.
    """
    schema = f"label {dict(df.dtypes)['label']}, class_size long"
    joined_df = df.join(
        F.broadcast(literal_table(df.sparkSession, class_sizes.items(), schema)),
        "label",
    )
    sample_rank = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53 * F.col("class_size")
    )
    sampled_df = (
        joined_df.select(sample_rank.alias("turn"), *df.columns)
        .where(F.col("turn") < per_class)
        .distinct()
    )
    return (
        sampled_df.orderBy(*sampled_df.columns)
        .limit(per_class * len(class_sizes))
        .drop("turn")
    )


def sample_labelled_documents(
    documents: DataFrame, labels_df: DataFrame, per_class: int
) -> tuple[DataFrame, dict]:
    """Return a bounded ``doc_id, text, label`` sample for labels 0 and 1, and the class sizes before sampling."""
    valid_df = labels_df.select("doc_id", F.col("label").cast("int")).where(
        "doc_id is not null and label in (0, 1)"
    )
    class_sizes = count_by_label(valid_df)
    sampled_df = F.broadcast(stratified_sample(valid_df, class_sizes, per_class))
    return documents.select("doc_id", "text").join(sampled_df, "doc_id"), class_sizes
