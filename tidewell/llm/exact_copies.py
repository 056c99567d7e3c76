"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts its text digests into a run. Each level of a binomial tree merges ``fan_in`` adjacent runs,
reducing equal digests to one record with the smallest identifier and the total row count. As the number of runs
shrinks, they are range-partitioned by digest into more shards, each with its own tree. A merge therefore never holds
more than one partition's worth of records, and there is no single root. This also handles skew: a text that makes up
a third of the corpus is still one record per run.

Equality is verified twice. At every level, records merge only if the SHA-256, the byte length and a second,
independent hash all match. Finally, every dropped text is compared byte for byte with the retained one.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrays import to_binary_array, to_byte_buffer, find_run_starts
from tidewell.llm.frames import Columns, broadcast_if_small, map_groups
from tidewell.llm.records import split_into_shards, decompress_records
from tidewell.operators.joins import join_lookup
from tidewell.session import materialize, register_modules_by_value

register_modules_by_value(__name__)

# Approximate maximum number of records per merge.
MERGE_RECORDS = 500_000

_DIGEST_BYTES, _KEY_BYTES = 32, 48
_RECORD = np.dtype([("key", f"S{_KEY_BYTES}"), ("identifier", "i8"), ("rows", "i8")])
_RUNS = "node long, shard long, run binary"

KeepPolicy = Literal["smallest", "largest"]


def group_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Null text is treated as empty. ``keep`` selects the ID retained per group; the tree always takes the minimum, so
    IDs are bitwise inverted for ``largest``. Repeated rows each count toward ``group_size`` and are all ``kept`` if
    their ID is. Rows with a null ID are never matched: each is kept in a group of one with a null ``keep_id``.
    Different texts with the same hashes and length raise ``RuntimeError`` instead of being dropped.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep is 'smallest' or 'largest', and fan_in is at least 2")
    transform_id = F.bitwise_not if keep == "largest" else F.col
    texts_df = documents.select(
        F.col("doc_id").cast("long"), _null_to_empty(F.col("text")).alias("text")
    )
    keyed_df = texts_df.select(
        "doc_id", _key(F.col("text")).alias("key"), F.spark_partition_id().alias("node")
    )
    keyed_df = materialize(keyed_df, "digests")
    records = keyed_df.filter("doc_id is not null").select(
        "node", "key", transform_id("doc_id").alias("identifier")
    )
    groups_df = _tree_aggregate_duplicates(records, fan_in).select(
        "key", transform_id("identifier").alias("keeper"), "rows"
    )
    joined_df = join_lookup(
        keyed_df, materialize(groups_df, "copy-groups"), ["key"], ["doc_id"], "left"
    )
    has_duplicates = F.col("doc_id").isNotNull() & F.col("keeper").isNotNull()
    keep_id = F.when(has_duplicates, F.col("keeper")).otherwise(F.col("doc_id"))
    result_df = joined_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.when(has_duplicates, F.col("rows")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "key",
    )
    result_df = materialize(result_df, "copy-verdicts")
    _check_hash_collisions(texts_df, result_df.filter("group_size > 1"))
    digest = F.lower(F.hex(F.substring("key", 1, _DIGEST_BYTES)))
    return result_df.withColumn("text_sha256", digest).drop("key")


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the documents kept by :func:`group_exact_duplicates`, with all columns. Repeated rows appear once."""
    duplicates_df = group_exact_duplicates(documents, keep).filter("group_size > 1")
    lookup_df = broadcast_if_small(
        duplicates_df.select("doc_id", F.unhex("text_sha256").alias("digest"), "kept")
    )
    digest = _digest(_null_to_empty(documents["text"]))
    join_condition = (documents["doc_id"] == lookup_df["doc_id"]) & (
        digest == lookup_df["digest"]
    )
    retained_df = documents.join(
        lookup_df, join_condition & lookup_df["kept"], "left_semi"
    )
    deduped_df = retained_df.select(
        F.struct("*").alias("row"), digest.alias("digest")
    ).dropDuplicates(["digest"])
    return documents.join(lookup_df, join_condition, "left_anti").union(
        deduped_df.select("row.*")
    )


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _key(text: Column) -> Column:
    """Build the deduplication key: the SHA-256 digest, then the byte length and xxHash64 as collision checks."""
    check_fields = (
        F.unhex(F.lpad(F.hex(value), 16, "0"))
        for value in (F.octet_length(text), F.xxhash64(text))
    )
    return F.concat(_digest(text), *check_fields)


def _tree_aggregate_duplicates(records: DataFrame, fan_in: int) -> DataFrame:
    """Return ``key, identifier, rows`` for each key that occurs more than once."""
    max_node, max_partition_rows = (
        records.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    num_leaves = (max_node or 0) + 1
    shards_per_leaf = (max_partition_rows or 0) // MERGE_RECORDS + 1

    def make_router(span: int) -> partial:
        return partial(
            _route_to_parent,
            fan_in=fan_in,
            shards=shards_per_leaf * min(span, num_leaves),
        )

    span = fan_in
    runs_df = records.mapInArrow(
        partial(_build_leaf_runs, send=make_router(span)), _RUNS
    )
    while span < num_leaves:
        span *= fan_in
        runs_df = map_groups(
            runs_df,
            ["node", "shard"],
            partial(_merge_level, send=make_router(span)),
            _RUNS,
        )
    return map_groups(
        runs_df, ["shard"], _merge_root, "key binary, identifier long, rows long"
    )


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs, aggregating to one record per key. NumPy's stable sort detects and merges presorted runs."""
    records = np.concatenate(runs)
    records = records.take(np.argsort(records["key"], kind="stable"))
    starts = find_run_starts(records["key"])
    merged = records.take(starts)
    merged["identifier"] = np.minimum.reduceat(records["identifier"], starts)
    merged["rows"] = np.add.reduceat(records["rows"], starts)
    return merged


def _route_to_parent(run: np.ndarray, node: int, fan_in: int, shards: int) -> Columns:
    """Range-partition a run by digest and assign the shards to its parent node."""
    key_prefixes = np.frombuffer(run["key"].astype("S8").tobytes(), ">u8").astype(
        np.uint64
    )
    shard_ids, payloads = split_into_shards(run, key_prefixes, shards)
    return {
        "node": [node // fan_in] * len(payloads),
        "shard": shard_ids,
        "run": payloads,
    }


def _build_leaf_runs(
    batches: Iterator[pa.RecordBatch], send: partial
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = np.ones(len(batch), _RECORD)
        nodes = batch["node"].to_numpy()
        records["key"] = to_byte_buffer(batch["key"])[0].view(_RECORD["key"])
        records["identifier"] = batch["identifier"].to_numpy()
        for node in np.unique(nodes).tolist():
            yield pa.record_batch(send(_merge([records[nodes == node]]), node))


def _merge_level(children: pa.RecordBatch, send: partial) -> Columns:
    return send(
        _merge(decompress_records(children["run"], _RECORD)),
        children["node"][0].as_py(),
    )


def _merge_root(children: pa.RecordBatch) -> Columns:
    run = _merge(decompress_records(children["run"], _RECORD))
    run = run[run["rows"] > 1]
    keys = to_binary_array(run["key"], np.arange(len(run) + 1))
    return {
        "key": keys,
        "identifier": run["identifier"].copy(),
        "rows": run["rows"].copy(),
    }


def _check_hash_collisions(texts_df: DataFrame, duplicates_df: DataFrame) -> None:
    """Raise if different texts share a key. Identical texts are combined map-side, which keeps the shuffle small."""
    candidates_df = texts_df.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_semi"
    )
    key_counts_df = (
        candidates_df.select("text").distinct().groupBy(_key(F.col("text"))).count()
    )
    if not key_counts_df.filter("count > 1").isEmpty():
        raise RuntimeError(
            "Different texts have the same SHA-256, length and second hash"
        )
