"""Timestamped, Snappy-compressed Parquet snapshots, partitioned by source and snapshot ID.

Committed snapshot files are immutable. The latest snapshot is resolved at read time rather than stored as a copy.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.dates import UNKNOWN, format_range, snapshot_id
from tidewell.operators.joins import inline_if_small, join_lookup
from tidewell.operators.profiles import date_bounds
from tidewell.session import literal_table
from tidewell.storage.committed import CommittedPartitionTable, PartitionWrite


class SnapshotStore:
    """Snapshots under ``root/<key>=<name>/snapshot_id=<YYYYMMDD_HHMMSS>/``. Each name may have its own schema."""

    def __init__(self, spark: SparkSession, root: str, key: str = "source"):
        self.spark = spark
        self.key = key
        self.folders = CommittedPartitionTable(spark, root, [key, "snapshot_id"])

    def save(self, name: str, stamp: str, rows: DataFrame) -> PartitionWrite | None:
        """Save a snapshot unless it already exists. An empty new snapshot is skipped and ``None`` is returned."""
        return self.find(name, stamp) or self.write(name, stamp, rows)

    def write(
        self,
        name: str,
        stamp: str,
        rows: DataFrame,
        before_commit: Callable[[], None] = lambda: None,
    ) -> PartitionWrite | None:
        """Write a snapshot, superseding any with the same name and timestamp once ``before_commit`` returns."""
        writes = self.folders.write(rows, [name, stamp], before_commit=before_commit)
        return writes[0] if writes else None

    def save_all(
        self, rows: DataFrame, timestamp_col: str = "snapshot_at"
    ) -> list[PartitionWrite]:
        """Save all new snapshots in ``rows`` in one write, identifying each by the key column and ``timestamp_col``."""
        partition_cols = self.folders.partition_by
        existing_snapshots = literal_table(
            self.spark, self.folders.current(), f"{self.key} string, snapshot_id string"
        )
        incoming_snapshots = (
            rows.select(self.key, timestamp_col)
            .distinct()
            .withColumn("snapshot_id", snapshot_id(F.col(timestamp_col)))
        )
        new_snapshots = inline_if_small(incoming_snapshots).join(
            existing_snapshots, partition_cols, "left_anti"
        )
        new_rows = join_lookup(
            rows, new_snapshots, [self.key, timestamp_col], spread_by=rows.columns
        )
        # Rebalance so that a small snapshot is written as one file and a large one is split across tasks.
        return self.folders.write(
            new_rows.select(*rows.columns, "snapshot_id").hint(
                "rebalance", *partition_cols
            )
        )

    def find(self, name: str, stamp: str | None = None) -> PartitionWrite | None:
        """Find the committed snapshot with the given timestamp, or the latest if ``stamp`` is omitted."""
        return self.folders.newest(name, stamp or "*")

    def read(
        self, name: str, stamp: str | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the snapshot returned by :meth:`find`, using its stored schema by default."""
        snapshot = self.find(name, stamp)
        if snapshot is None:
            raise FileNotFoundError(
                f"No complete snapshot {stamp or 'at all'} of {name} in {self.folders.root}"
            )
        return self.spark.read.load(snapshot.path, "parquet", schema)

    def bounds(self, snapshots: Iterable[PartitionWrite]) -> DataFrame:
        """Compute ``row_count``, ``first_date`` and ``last_date`` for the given snapshots from their files."""
        dates = self.folders.read(
            snapshots, f"{self.key} string, snapshot_id string, date date"
        )
        return date_bounds(dates.fillna({self.key: ""}), self.folders.partition_by)

    def versions(self) -> DataFrame:
        """List every committed snapshot with its row count, date range and whether it is the latest for its name."""
        snapshots = self.folders.current()
        latest_ids = literal_table(
            self.spark,
            dict(sorted(snapshots)).items(),
            f"{self.key} string, latest_id string",
        )
        first_date = F.col("first_date")
        last_date = F.col("last_date")
        return (
            self.bounds(snapshots.values())
            .join(latest_ids, self.key)
            .select(
                self.key,
                "snapshot_id",
                "row_count",
                F.when(first_date.isNull(), UNKNOWN)
                .otherwise(format_range(first_date, last_date))
                .alias("date_range"),
                (F.col("snapshot_id") == F.col("latest_id")).alias("is_latest"),
            )
        )
