"""Partitioned tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so a failure in between loses data. Instead,
each write here is a regular partitioned append to its own directories, followed by an empty commit marker::

    root/source=fred/snapshot_id=20250704_060000/write_id=00000002-9f3c1a7e5b2d/part-*.parquet
    root/_committed/00000002-9f3c1a7e5b2d

Readers use each partition's latest committed write. Multi-partition writes are therefore atomic, concurrent readers
are unaffected, and nothing is deleted.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewell.operators.joins import sort_with_range_partitioning
from tidewell.session import literal_table
from tidewell.storage.folders import Folders

WRITE_ID = "write_id"

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionWrite(NamedTuple):
    """The output directory of one write in one partition. Partition values are strings, as in the directory names."""

    write_id: str
    partition: tuple[str, ...]
    path: str


def validate_path_segment(name: str) -> str:
    """Return ``name`` if it is a valid path segment, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"{name!r} cannot name a folder; use letters, digits, '_', '.' and '-'"
        )
    return name


class CommittedPartitionTable:
    """A partitioned table under ``root``. Concurrent writers must use non-overlapping ``partition_prefix`` values."""

    def __init__(self, spark: SparkSession, root: str, partition_by: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        self._folders = Folders(spark, self.root)

    def declare(self, name: str, **properties: object) -> None:
        """Save properties for the table, or a named part of it, on first use. Raise if later calls do not match."""
        path = f"{self.root}/_{name}.json"
        if not self._folders.exists(path):
            self._folders.write_text(path, json.dumps(properties))
        elif (
            stored_properties := json.loads(self._folders.read_text(path))
        ) != properties:
            raise ValueError(
                f"The {name} at {self.root} was created with {stored_properties}, not {properties}"
            )

    def write(
        self,
        rows: DataFrame,
        partition_prefix: Sequence[str] = (),
        order: Sequence[Column | str] = (),
        before_commit: Callable[[], None] = lambda: None,
    ) -> list[PartitionWrite]:
        """Write and commit ``rows``, sorting each partition by ``order``. Return the new directories, if any.

        ``partition_prefix`` gives static values for the leading partition columns, which ``rows`` should omit.
        Only directories under that prefix are listed.
        """
        static_partitions = (
            f"{name}={validate_path_segment(value)}"
            for name, value in zip(self.partition_by, partition_prefix)
        )
        output_path = "/".join([self.root, *static_partitions])
        partition_cols = [*self.partition_by[len(partition_prefix) :], WRITE_ID]
        last_write_id = max(
            (write.write_id for write in self._list("*", partition_prefix)), default="0"
        )
        write_id = (
            f"{int(last_write_id.partition('-')[0]) + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        output_df = rows.withColumn(WRITE_ID, F.lit(write_id))
        writer = (
            sort_with_range_partitioning(output_df, [*partition_cols, *order])
            if order
            else output_df
        ).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(
            output_path, mode="append", partitionBy=partition_cols, compression="snappy"
        )
        writes = self._list(write_id, partition_prefix)
        if writes:
            before_commit()
            self._folders.touch(self._marker(write_id))
        return writes

    def newest(self, *partition_prefix: str) -> PartitionWrite | None:
        """Return the latest committed write of the last partition under the prefix, without listing commit markers."""
        candidates = sorted(
            self._list("*", partition_prefix),
            key=lambda write: (write.partition, write.write_id),
        )
        return next(
            (
                write
                for write in reversed(candidates)
                if self._folders.exists(self._marker(write.write_id))
            ),
            None,
        )

    def committed(self) -> list[PartitionWrite]:
        """List all committed writes, oldest first within each partition."""
        committed_ids = self._committed_ids()
        return [write for write in self._list("*") if write.write_id in committed_ids]

    def current(self) -> dict[tuple[str, ...], PartitionWrite]:
        """Return the latest committed write for each partition."""
        return {write.partition: write for write in self.committed()}

    def abandoned(self) -> list[PartitionWrite]:
        """List uncommitted writes. A retention job may delete them while no writer is running."""
        committed_ids = self._committed_ids()
        return [
            write for write in self._list("*") if write.write_id not in committed_ids
        ]

    def superseded(self) -> list[PartitionWrite]:
        """List writes replaced by a later commit. Tables read through :meth:`current` no longer need them."""
        committed = self.committed()
        latest_by_partition = {write.partition: write for write in committed}
        return [
            write
            for write in committed
            if latest_by_partition[write.partition] != write
        ]

    def read(self, writes: Iterable[PartitionWrite], schema: str) -> DataFrame:
        """Read the given writes. ``schema`` may include partition columns and omit data columns."""
        paths = [write.path for write in writes]
        if not paths:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, {WRITE_ID} string").option(
            "basePath", self.root
        )
        return reader.parquet(*paths).select(*StructType.fromDDL(schema).names)

    def _marker(self, write_id: str) -> str:
        return f"{self.root}/_committed/{write_id}"

    def _committed_ids(self) -> set[str]:
        return {
            path.rpartition("/")[2]
            for path in self._folders.glob(self._marker("[0-9]*"))
        }

    def _list(
        self, write_id: str, partition_prefix: Sequence[str] = ()
    ) -> list[PartitionWrite]:
        partition_spec = (
            dict.fromkeys(self.partition_by, "*")
            | dict(zip(self.partition_by, partition_prefix))
            | {WRITE_ID: write_id}
        )
        writes = []
        for path in self._folders.glob(
            "/".join(
                [
                    self.root,
                    *(f"{name}={value}" for name, value in partition_spec.items()),
                ]
            )
        ):
            *values, parsed_write_id = (
                unquote(segment.partition("=")[2])
                for segment in path.split("/")[-len(partition_spec) :]
            )
            writes.append(
                PartitionWrite(
                    parsed_write_id,
                    tuple(
                        "" if value == _HIVE_DEFAULT_PARTITION else value
                        for value in values
                    ),
                    path,
                )
            )
        return sorted(writes)
