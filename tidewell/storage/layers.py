"""A merge-on-read table whose write cost scales with the size of the change.

Each write creates a layer in its own Parquet directory, and readers merge rows that share a key across layers.
A small manifest lists the active layers. Replacing it commits a write, so opening the table needs no directory listing.
When newer layers outgrow an older one they are compacted with it, which keeps both the layer count and write
amplification logarithmic.
"""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewell.session import literal_table
from tidewell.storage.folders import Folders

# Compact a layer with all newer layers once their combined row count reaches this multiple of its own.
COMPACTION_THRESHOLD = 3


class LayeredTable:
    """A single-writer table stored under ``root/layer=<id>/``.

    ``merge_fn`` reduces rows to one per key and must give the same result whether applied incrementally or all at once.
    If ``parted_by`` is set, each layer is partitioned by that column and readers can select specific partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        parted_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._names = StructType.fromDDL(schema).names
        self._resolve = merge_fn
        self._parted_by = parted_by
        self._folders = Folders(spark, root)
        self._index = f"{self._folders.root}/_layers.json"

    def layers(self) -> dict[str, int]:
        """Return a mapping of active layer names to row counts, oldest first."""
        return (
            json.loads(self._folders.read_text(self._index))
            if self._folders.exists(self._index)
            else {}
        )

    def next_number(self) -> int:
        """Return a monotonically increasing sequence number for the next write."""
        return int(max(self.layers(), default="0").partition("-")[0]) + 1

    def stored(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the rows of all active layers without merging them."""
        return self._scan(list(self.layers()), partitions)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table as of its latest commit. Later writes do not affect the returned DataFrame."""
        layer_names = list(self.layers())
        df = self._scan(layer_names, partitions)
        return self._resolve(df).select(*self._names) if len(layer_names) > 1 else df

    def append(self, df: DataFrame) -> None:
        """Merge the rows of ``df`` by key and commit them as a new layer. Stored rows are read only for compaction."""
        layers = self.layers() | self._write(df)
        layer_names = list(layers)
        row_counts = list(layers.values())
        compact_from = next(
            (
                i
                for i, row_count in enumerate(row_counts)
                if COMPACTION_THRESHOLD * row_count <= sum(row_counts[i + 1 :])
            ),
            None,
        )
        if compact_from is not None:
            layers = dict(zip(layer_names[:compact_from], row_counts)) | self._write(
                self._scan(layer_names[compact_from:])
            )
        self._folders.write_text(self._index, json.dumps(layers))

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        self._folders.write_text(self._index, json.dumps(self._write(df)))

    def unused(self) -> list[str]:
        """List the directories of compacted, replaced and uncommitted layers.

        A retention job may delete them while no other job is running.
        """
        active_paths = set(map(self._path, self.layers()))
        return [
            path
            for path in self._folders.glob(self._path("*"))
            if path not in active_paths
        ]

    def _path(self, name: str) -> str:
        return f"{self._folders.root}/layer={name}"

    def _write(self, df: DataFrame) -> dict[str, int]:
        name = f"{self.next_number():010d}-{uuid.uuid4().hex[:12]}"
        merged_df = self._resolve(df).select(*self._names)
        if self._parted_by:
            merged_df = merged_df.hint("rebalance", self._parted_by)
        merged_df.write.parquet(self._path(name), partitionBy=self._parted_by)
        row_count = self._scan([name]).count()
        return {name: row_count} if row_count else {}

    def _scan(
        self, layer_names: Sequence[str], partitions: Sequence[str] | None = None
    ) -> DataFrame:
        paths = [self._path(name) for name in layer_names]
        if partitions is not None:
            partition_paths = (
                f"{path}/{self._parted_by}={partition}"
                for path in paths
                for partition in partitions
            )
            paths = list(filter(self._folders.exists, partition_paths))
        if not paths:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, layer string").option(
            "basePath", self._folders.root
        )
        return reader.parquet(*paths).select(*self._names)
