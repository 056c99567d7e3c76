"""Spark session setup and shared storage for intermediate tables."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewell.storage.folders import Folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch and list aggregates fall back to sort-based aggregation at this many groups per task (default: 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A run over all sources generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tidewell").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidewell-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/tidewell-{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so it is computed only once.

    The copy survives executor loss, truncates the lineage, and gives the optimizer size statistics for downstream
    joins. It is deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{_scratch_folder(spark.sparkContext, shared_folder(spark))}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _scratch_folder(context: SparkContext, shared: str) -> str:
    return Folders(SparkSession.active(), shared).scratch(
        f"tidewell-scratch-{context.applicationId}"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so short jobs can use task slots that long jobs leave idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value with their tasks, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
