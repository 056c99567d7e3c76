"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Sets are grouped into size bands.
Within a band, the similarity threshold bounds the Hamming distance between two matching sets. The shingle domain is
partitioned into parts of three cells each, and a set's content in each pair of cells forms one signature. A part with
at most one difference yields an equal signature, and there are enough parts that matching sets share several.

1. Deduplicate identical sets, keeping one representative.
2. Drop signatures that occur in only one set. A set that must share ``m`` signatures with any match also drops its
   ``m - 1`` most frequent ones (prefix filtering). This loses no matches and empties the buckets caused by boilerplate.
3. Merge buckets with the same minimum id into a candidate group, and compute exact similarities in bounded-size tiles.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.arrays import (
    THIN_SLICE_BYTES,
    to_binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)
from tidewell.llm.frames import (
    Columns,
    broadcast_if_small,
    map_groups,
    map_text_batches,
    count_required_parts,
    iter_sub_batches,
)
from tidewell.llm.records import (
    split_into_shards,
    compress_records,
    hash_to_shard,
    decompress_records,
)
from tidewell.llm.tiles import (
    min_reachable_ids,
    assign_block_pair_tiles,
    assign_tree_tiles,
)
from tidewell.operators.components import connected_components
from tidewell.operators.joins import join_lookup
from tidewell.session import materialize, register_modules_by_value

register_modules_by_value(__name__)

# Target number of signatures per shard.
SHARD_SIGNATURES = 1_000_000
# Target number of shingles per block of a candidate group. Each set counts as at least LEAST_WEIGHT shingles.
BLOCK_SHINGLES = 500_000
LEAST_WEIGHT = 1000
# Number of shingle columns per matrix multiplication when computing intersection sizes.
MATRIX_COLUMNS = 4096

CELLS_PER_PART = 3
# Inclusive upper bound on set size for each band. Bands grow by a factor of 1.5.
BAND_TOPS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))

_HOLDING = np.dtype(
    [
        ("signature", "u8"),
        ("doc_id", "i8"),
        ("size", "i4"),
        ("spare", "i4"),
        ("band", "i1"),
    ]
)
_PAIR = "left_id long, right_id long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``words`` words is one shingle.
    A null or blank text has an empty set and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def differences(self, smaller_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum Hamming distance between two matching sets, given the size of the smaller one."""
        return smaller_size * (100 - self.percent) // self.percent


def find_similar_components(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component with its minimum id.

    The edges of a large candidate group are never enumerated. Its blocks are first compared along a tree, which takes
    linear work and merges large clusters of near-duplicates. Only members outside the group's largest component are
    then compared with all other members.

    Rows with the same id belong to the same component. A row with a null id never matches and has a null component.
    """
    set_sizes, members, shingle_sets = _generate_candidates(documents, config)
    find_edges = partial(_find_spanning_edges, percent=config.percent)
    duplicates = set_sizes.filter("doc_id <> set_id").select("doc_id", "set_id")
    components = connected_components(
        duplicates.union(
            _compare_tiles(assign_tree_tiles(members), shingle_sets, find_edges, _PAIR)
        )
    )
    large_groups = members.filter("blocks > 2")
    if not large_groups.isEmpty():
        extra_edges = _compare_tiles(
            _build_unresolved_tiles(large_groups, components),
            shingle_sets,
            find_edges,
            _PAIR,
        )
        components = connected_components(components.union(extra_edges))
    labelled = join_lookup(
        set_sizes,
        components.toDF("doc_id", "component"),
        ["doc_id"],
        ["n_shingles"],
        "left",
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct sets as ``left_id, right_id, jaccard``, and ``doc_id, n_shingles, set_id`` per row.

    ``set_id`` is the minimum id among documents with the same shingle set, or null for an empty set or a null id. The
    pair count is quadratic in cluster size, so prefer :func:`find_similar_components` when only the clusters are needed.
    """
    set_sizes, members, shingle_sets = _generate_candidates(documents, config)
    find_edges = partial(_find_all_edges, percent=config.percent)
    return (
        _compare_tiles(
            assign_block_pair_tiles(members),
            shingle_sets,
            find_edges,
            f"{_PAIR}, jaccard double",
        ).distinct(),
        set_sizes,
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose id is null or the minimum of its connected component, preserving all columns."""
    duplicate_ids = (
        find_similar_components(documents, config)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "near-copies"))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _generate_candidates(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set size and set id, the candidate group members, and those members' shingle sets."""
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    set_sizes = _assign_set_ids(texts, config)
    representatives = set_sizes.filter("doc_id = set_id")
    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
    duplicate_ids = (
        set_sizes.filter("doc_id <> set_id")
        .select("doc_id")
        .join(representatives, "doc_id", "left_anti")
    )
    deduplicated = texts.join(
        broadcast_if_small(materialize(duplicate_ids, "copies")), "doc_id", "left_anti"
    )
    members = _build_candidate_groups(
        _find_shared_signatures(
            deduplicated.filter("doc_id is not null"), config, total_shingles
        )
    )

    def serialize_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_binary_array(*hash_shingles(batch["text"], config.words)),
        }

    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    shingle_sets = map_text_batches(
        candidate_texts,
        serialize_shingles,
        "doc_id long, shingles binary",
        THIN_SLICE_BYTES,
    )
    return set_sizes, members, materialize(shingle_sets, "shingles")


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def compute_signatures(
    ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return postings sorted by signature, each with the number of signatures its set can prune in that band.

    A pair is matched in the band of its smaller set, so each set also emits signatures for every band down to that of
    its smallest possible match.
    """
    sizes = np.diff(offsets)
    min_band = np.searchsorted(BAND_TOPS, -(-sizes * config.percent // 100))
    band_counts = (np.searchsorted(BAND_TOPS, sizes) - min_band + 1) * (sizes > 0)
    set_idx = np.repeat(np.arange(len(sizes)), band_counts)
    band = concat_ranges(min_band, band_counts)
    set_size = sizes[set_idx]
    band_max = BAND_TOPS[band]

    # More than max_distance / 2 parts guarantee one shared signature. Extra parts let sets prune frequent signatures.
    n_parts = config.differences(band_max) * 3 // 5 + 4
    max_distance = config.differences(np.minimum(set_size, band_max))
    min_shared = np.maximum(2 * n_parts - max_distance, 3 * n_parts - 2 * max_distance)

    n_cells = n_parts * CELLS_PER_PART
    cell_offsets = lengths_to_offsets(n_cells)
    shingles = hashes[concat_ranges(offsets[set_idx], set_size)]
    cell_idx = np.repeat(cell_offsets[:-1], set_size) + hash_to_shard(
        shingles, np.repeat(n_cells, set_size)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    cell_sums = np.diff(
        prefix_sums[
            lengths_to_offsets(np.bincount(cell_idx, minlength=cell_offsets[-1]))
        ]
    ).reshape(-1, CELLS_PER_PART)
    pair_sums = cell_sums + np.roll(cell_sums, 1, axis=1)
    signatures = pair_sums.ravel() + mix64(
        concat_ranges(band << 32, n_cells).astype(np.uint64)
    )

    band_records = np.rec.fromarrays(
        [np.zeros(len(band)), ids[set_idx], set_size, min_shared - 1, band],
        dtype=_HOLDING,
    )
    order = np.argsort(signatures)
    postings = np.asarray(band_records).take(
        offsets_to_segment_ids(cell_offsets)[order]
    )
    postings["signature"] = signatures[order]
    return postings


def _assign_set_ids(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_digests(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = hash_shingles(batch["text"], config.words)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }

    set_digests = map_text_batches(
        texts,
        compute_digests,
        "doc_id long, n_shingles long, digest binary",
        THIN_SLICE_BYTES,
    )
    set_digests = materialize(set_digests, "set-digests")
    duplicate_sets = set_digests.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    duplicate_sets = materialize(
        duplicate_sets.filter("rows > 1").drop("rows"), "repeated-sets"
    )
    joined = join_lookup(set_digests, duplicate_sets, ["digest"], ["doc_id"], "left")
    set_id = F.when(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0),
        F.coalesce("least", "doc_id"),
    )
    return materialize(
        joined.select("doc_id", "n_shingles", set_id.alias("set_id")), "set-sizes"
    )


def _find_shared_signatures(
    texts: DataFrame, config: SimilarityConfig, shingles: int
) -> DataFrame:
    """Return one row per posting for signatures that occur more than once."""
    n_shards = (
        4 * config.differences(shingles) // SHARD_SIGNATURES
        + shingles // (20 * SHARD_SIGNATURES)
        + 1
    )
    n_shards = max(n_shards, texts.sparkSession.sparkContext.defaultParallelism)

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        return compute_signatures(
            batch["doc_id"].to_numpy(),
            *hash_shingles(batch["text"], config.words),
            config,
        )

    def shard_postings(batch: pa.RecordBatch) -> Columns:
        postings = np.concatenate(
            [build_postings(sub_batch) for sub_batch in iter_sub_batches(batch)]
        )
        postings = postings.take(np.argsort(postings["signature"], kind="stable"))
        # Two postings are enough for a shard to detect a shared signature. Route the rest of this batch's postings
        # to a negative shard id derived from the batch, so that a hot signature cannot overload a single task.
        is_overflow = np.zeros(len(postings), bool)
        is_overflow[2:] = postings["signature"][2:] == postings["signature"][:-2]
        primary = postings.compress(~is_overflow)
        shard_ids, payloads = split_into_shards(primary, primary["signature"], n_shards)
        overflow_shard = -1 - xxhash.xxh32_intdigest(
            batch["doc_id"].to_numpy().tobytes()
        )
        return {
            "shard": [*shard_ids, overflow_shard],
            "holdings": [*payloads, compress_records(postings.compress(is_overflow))],
        }

    def filter_shared(shard: pa.RecordBatch) -> Columns:
        postings = np.concatenate(decompress_records(shard["holdings"], _HOLDING))
        if shard["shard"][0].as_py() >= 0:
            _, bucket_idx, bucket_sizes = np.unique(
                postings["signature"], return_inverse=True, return_counts=True
            )
            postings = postings.compress(bucket_sizes[bucket_idx] > 1)
        columns = {name: postings[name].copy() for name in _HOLDING.names}
        return columns | {"signature": columns["signature"].view(np.int64)}

    sharded = map_text_batches(texts, shard_postings, "shard long, holdings binary")
    shared_signatures = map_groups(
        sharded,
        ["shard"],
        filter_shared,
        "signature long, doc_id long, size int, spare int, band byte",
    )
    return materialize(shared_signatures, "shared-signatures")


def _build_candidate_groups(shared_signatures: DataFrame) -> DataFrame:
    """Return ``group_id, doc_id, weight, blocks, block``, such that every matching pair shares at least one group."""
    buckets = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("group_id")
    )
    postings = join_lookup(
        shared_signatures, materialize(buckets, "buckets"), ["signature"], ["doc_id"]
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("holders"), "signature"
    )
    filtered = postings.withColumn(
        "turn", F.row_number().over(frequency_window)
    ).filter("turn > spare")
    members = filtered.groupBy("group_id", "doc_id").agg(
        F.greatest(F.max("size"), F.lit(LEAST_WEIGHT)).alias("weight")
    )
    members = materialize(members, "members")
    groups = members.groupBy("group_id").agg(
        count_required_parts(F.sum("weight"), BLOCK_SHINGLES).alias("blocks"),
        F.count("*").alias("sets"),
    )
    groups = materialize(groups.filter("sets > 1").drop("sets"), "groups")
    with_block_counts = join_lookup(members, groups, ["group_id"], ["doc_id"])
    return materialize(
        with_block_counts.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")),
        "blocks",
    )


def _build_unresolved_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every member of the group."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.select(
        "group_id",
        "doc_id",
        "weight",
        F.coalesce("component", "doc_id").alias("component"),
    )
    labelled = materialize(labelled, "placed-members")
    weights = labelled.groupBy("group_id", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = weights.groupBy("group_id").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        count_required_parts(F.sum("weight") - F.max("weight"), BLOCK_SHINGLES).alias(
            "open_blocks"
        ),
        count_required_parts(F.max("weight"), BLOCK_SHINGLES).alias("main_blocks"),
    )
    with_layout = join_lookup(
        labelled,
        materialize(layouts.filter("open_blocks > 0"), "layouts"),
        ["group_id"],
        ["doc_id"],
    )
    id_hash = F.xxhash64("doc_id")
    unresolved_blocks = F.col("open_blocks")
    block = F.when(
        F.col("component") == F.col("main"),
        unresolved_blocks + F.pmod(id_hash, "main_blocks"),
    )
    block_cols = {
        "block": block.otherwise(F.pmod(id_hash, unresolved_blocks)),
        "blocks": unresolved_blocks + F.col("main_blocks"),
    }
    return assign_block_pair_tiles(with_layout.withColumns(block_cols), "open_blocks")


def _compare_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, find_edges: partial, schema: str
) -> DataFrame:
    with_shingles = tiles.select("group_id", "tile", "doc_id").join(
        shingle_sets.hint("merge"), "doc_id"
    )
    return map_groups(with_shingles, ["group_id", "tile"], find_edges, schema)


def _compute_overlaps(
    tile: pa.RecordBatch, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids and pairwise intersection and union sizes for the tile's sets with enough shared shingles to match."""
    buffer, offsets = to_byte_buffer(tile["shingles"])
    sizes = np.diff(offsets) // 8
    row_idx = offsets_to_segment_ids(offsets // 8)
    _, col_idx, doc_freq = np.unique(
        buffer.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[col_idx] > 1
    is_candidate = (
        100 * np.bincount(row_idx[is_shared], minlength=len(sizes)) >= percent * sizes
    )
    entry_mask = is_shared & is_candidate[row_idx]
    row_idx = (np.cumsum(is_candidate) - 1)[row_idx[entry_mask]]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[col_idx[entry_mask]]
    sizes = sizes[is_candidate]
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, col_idx.max(initial=-1) + 1, MATRIX_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(sizes), col_idx[in_chunk].max(initial=start) - start + 1), np.float32
        )
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection += (matrix @ matrix.T).astype(np.int64)
    return (
        tile["doc_id"].to_numpy()[is_candidate],
        intersection,
        sizes[:, None] + sizes - intersection,
    )


def _find_all_edges(tile: pa.RecordBatch, percent: int) -> Columns:
    ids, intersection, union = _compute_overlaps(tile, percent)
    left, right = np.nonzero(
        (100 * intersection >= percent * union) & (ids[:, None] < ids)
    )
    return {
        "left_id": ids[left],
        "right_id": ids[right],
        "jaccard": intersection[left, right] / union[left, right],
    }


def _find_spanning_edges(tile: pa.RecordBatch, percent: int) -> Columns:
    """Return edges connecting each set to the minimum id of its connected component within the tile."""
    ids, intersection, union = _compute_overlaps(tile, percent)
    min_ids = min_reachable_ids(ids, 100 * intersection >= percent * union)
    return {"left_id": min_ids[min_ids < ids], "right_id": ids[min_ids < ids]}
