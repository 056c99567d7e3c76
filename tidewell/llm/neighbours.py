"""Near-duplicate detection for embeddings using NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011): a neighbour's neighbour is likely to be a neighbour. Each vector keeps a list of its nearest known neighbours.
Each step runs a local join that compares a vector's forward and reverse neighbours with each other and updates their
lists. Random-hyperplane locality-sensitive hashing (LSH) seeds the lists and adds new candidates in every step.

A link is a pair with cosine similarity at or above the threshold. A list that fills up with links doubles in size until
it has spare capacity or reaches the maximum. A few vectors with expanded lists, resampled each step, act as hubs whose
entire list enters the local join. Every link found also connects its two vectors into one component, even if it does
not fit in a list. The search stops when few links in the non-full lists are new and a brute-force audit of sampled
vectors meets the target recall.

A vector with a full list stops searching. Its component is treated as a dense cluster (the ``in_crowd`` column). The
cluster is compared exactly with every vector that its centroid and radius cannot prune, and is merged with every
component it links to.

Links are then counted exactly within each component, without materializing the pairs. Vectors within half the threshold
angle of the component's centroid are all linked to each other, so comparisons between them are skipped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.frames import (
    Columns,
    map_groups,
    count_required_parts,
    make_sliced_udf,
)
from tidewell.llm.tiles import min_reachable_ids, assign_block_pair_tiles
from tidewell.operators.components import connected_components
from tidewell.operators.joins import join_lookup
from tidewell.operators.reshape import union_tables
from tidewell.session import literal_table, materialize, register_modules_by_value

register_modules_by_value(__name__)

# Target number of vectors per LSH bucket and per comparison block; larger groups are split into blocks.
LEAF_VECTORS = 128
BLOCK_VECTORS = 512
# Number of independent LSH tables used to seed the neighbour lists, and to add candidates in each later step.
FIRST_CUTS, LATER_CUTS = 4, 2
# A vector with an expanded list is a hub if fewer than this many of its links precede it in the step's hash order.
HUBS = 2
# The graph has converged when at most this fraction of its links is new.
SETTLED_SHARE = 0.02
# Tolerance in radians added to a dense cluster's search radius, so that rounding error never prunes a link.
ANGLE_SLACK = 1e-5

_ENTRY = "node long, neighbour long, cosine double, is_tie boolean"


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for the NN-descent search and its recall audit.

    Vectors with a cosine similarity of at least ``threshold`` are linked. Neighbour lists grow from ``list_size`` to
    ``max_list_size``.

    The audit compares three hash-based samples of ``audit_size`` vectors with all other vectors. The strata are vectors
    with full lists, other vectors in their components, and the rest. A sample's recall is the mean fraction of each
    vector's true links that fall within its component; the minimum over the samples is used. The search raises
    ``RuntimeError`` if ``min_recall`` is not reached within ``max_steps``, or a vector with a full list misses a link.
    """

    threshold: float = 0.93
    list_size: int = 8
    max_list_size: int = 32
    audit_size: int = 2000
    min_recall: float = 0.97
    max_steps: int = 40


class NeighbourGraph(NamedTuple):
    """Result of the NN-descent search.

    ``members`` maps each ``vec_id`` to its ``node``, the minimum id with the same vector and label, and gives the
    node's row count as ``copies``. ``vectors`` holds each node's ``embedding``, ``links`` the ``neighbour`` and
    ``cosine`` of each link in its neighbour list, and ``components`` its ``component`` if it has any link.
    """

    members: DataFrame
    vectors: DataFrame
    links: DataFrame
    components: DataFrame
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each ``vec_id, embedding, label`` row.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the minimum id in
    the connected component, and the row with that id is ``kept``. An invalid row (see :func:`build_neighbour_graph`)
    forms its own component; if its id is null, it is kept with a null component.
    """
    members, vectors, _, components, recall = build_neighbour_graph(embeddings, descent)
    link_counts = materialize(
        _count_neighbours(vectors, components, descent.threshold), "link-counts"
    )
    component = F.coalesce("component", "node", "vec_id")
    return join_lookup(members, link_counts, ["node"], ["vec_id"], "left").select(
        "vec_id",
        (F.col("copies") - 1 + F.zeroifnull("linked")).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def build_neighbour_graph(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Find links between vectors with the same label and dimension, using double-precision cosine similarity.

    A row is invalid if its id, label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Invalid rows are not compared and get a null node. Identical vectors are deduplicated before the
    search. Ties in similarity are broken by id.
    """
    members, vectors = _deduplicate_vectors(embeddings)
    neighbours = literal_table(embeddings.sparkSession, [], _ENTRY)
    cutoffs = literal_table(embeddings.sparkSession, [], "node long, floor double")
    last_audit_link_count = None
    for step in range(descent.max_steps + 1):
        groups = _assign_lsh_buckets(vectors, step)
        if step:
            groups = groups.union(_build_neighbourhoods(neighbours, descent, step))
            cutoffs = neighbours.filter(F.col("place") == descent.list_size).select(
                "node", F.col("cosine").alias("floor")
            )
        tiles = _build_tiles(groups).join(
            vectors.drop("bits", "copies").join(cutoffs, "node", "left"), "node"
        )
        compare_tile = partial(_local_join, descent=descent)
        candidates = map_groups(
            tiles, ["space", "group_id", "tile"], compare_tile, _ENTRY
        )
        neighbours = materialize(
            _update_neighbour_lists(neighbours, candidates, descent, step),
            "neighbour-lists",
        )
        links = neighbours.filter(F.col("cosine") >= descent.threshold)
        if not step:
            continue
        link_count, new_fraction = _progress(links)
        # Retry a failed audit only if new links have been found since.
        if step == descent.max_steps or (
            new_fraction <= SETTLED_SHARE and link_count != last_audit_link_count
        ):
            last_audit_link_count = link_count
            unmerged = connected_components(
                neighbours.filter("is_tie").select("node", "neighbour")
            )
            annotated = _annotate_vectors(vectors, neighbours, unmerged)
            components = _merge_dense_clusters(annotated, unmerged, descent.threshold)
            recall = _estimate_recall(
                (
                    annotated
                    if components is unmerged
                    else _annotate_vectors(vectors, neighbours, components)
                ),
                descent,
            )
            if recall >= descent.min_recall:
                return NeighbourGraph(
                    members,
                    vectors,
                    links.select("node", "neighbour", "cosine"),
                    components,
                    recall,
                )
    raise RuntimeError(
        f"Recall is still below {descent.min_recall} after {descent.max_steps} steps"
    )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from ``vec_id`` to ``node``, and the distinct vectors.

    ``space`` identifies a label and dimension; ``bits`` is the number of LSH hyperplanes that partition that space.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda x: x != 0)
    )
    digest = F.when(
        is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    )
    space = F.xxhash64("label", F.size(vector))
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        digest.alias("digest"),
        space.alias("space"),
        vector,
    )
    hashed = materialize(hashed, "vector-digests")
    deduped = hashed.filter("digest is not null").groupBy(
        "digest", "space", "embedding"
    )
    deduped = materialize(
        deduped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vector-classes",
    )
    lookup = deduped.select("digest", "node", "copies")
    members = join_lookup(
        hashed.select("vec_id", "digest"), lookup, ["digest"], ["vec_id"], "left"
    )
    members = members.select(
        "vec_id", "node", F.coalesce("copies", F.lit(1)).alias("copies")
    )
    num_bits = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / LEAF_VECTORS))).cast(
        "int"
    )
    spaces = materialize(deduped.groupBy("space").agg(num_bits.alias("bits")), "spaces")
    vectors = join_lookup(deduped.drop("digest"), spaces, ["space"], ["node"])
    return materialize(members, "vector-members"), materialize(vectors, "vectors")


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return vectors of equal dimension as a matrix of L2-normalized rows, pre-scaling them to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _assign_lsh_buckets(vectors: DataFrame, step: int) -> DataFrame:
    """Assign each vector to one bucket per LSH table, using random hyperplanes seeded by ``step``."""
    num_tables = LATER_CUTS if step else FIRST_CUTS

    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        codes = np.zeros((len(embeddings), num_tables), np.int64)
        for dim in np.unique(dims):
            planes = np.random.default_rng(step).standard_normal((dim, num_tables * 32))
            sign_bits = (
                _normalize_vectors(embeddings.filter(pa.array(dims == dim))) @ planes
                > 0
            )
            codes[dims == dim] = np.packbits(sign_bits, axis=1).view("<u4")
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, num_tables, dtype=np.int32), codes.ravel()
        )

    signatures = make_sliced_udf(compute_signatures, "array<long>", 1 << 20)(
        F.col("embedding")
    )
    hashed = vectors.select(
        "node", "space", "bits", F.posexplode(signatures).alias("cut", "code")
    )
    bucket_expr = "xxhash64(space, cut, shiftright(code, greatest(32 - bits, 0)))"
    return hashed.selectExpr(
        f"{bucket_expr} as group_id", "node", "true as fresh", "false as whole"
    )


def _build_neighbourhoods(
    neighbours: DataFrame, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Group each vector's forward and reverse neighbours for the local join.

    Of the top ``list_size`` entries, all links and a 50% sample of the rest are used. Hubs add their entire list.
    """
    is_sampled = (F.col("cosine") >= descent.threshold) | (
        F.xxhash64("node", "neighbour", F.lit(step)) < 0
    )
    sampled = neighbours.filter(is_sampled & (F.col("place") <= descent.list_size))
    edges = sampled.selectExpr(
        "stack(2, node, neighbour, neighbour, node) as (group_id, member)", "fresh"
    )
    edges = edges.union(
        neighbours.filter("is_hub").selectExpr("node", "neighbour", "true")
    )
    members = edges.groupBy("group_id", F.col("member").alias("node")).agg(
        F.max("fresh").alias("fresh")
    )
    return members.withColumn("whole", F.lit(True))


def _build_tiles(groups: DataFrame) -> DataFrame:
    """Split the groups that have new members into comparison tiles.

    A ``whole`` group gets a tile for every pair of blocks; an LSH bucket is only compared within each block.
    """
    groups = materialize(groups, "neighbourhoods")
    sizes = groups.groupBy("group_id").agg(
        F.count("*").alias("size"), F.max("fresh").alias("fresh")
    )
    num_blocks = count_required_parts(F.col("size"), BLOCK_VECTORS).alias("blocks")
    sizes = sizes.filter("fresh and size > 1").select("group_id", num_blocks)
    active_groups = join_lookup(
        groups, materialize(sizes, "group-sizes"), ["group_id"], ["node"]
    )
    block = F.pmod(F.xxhash64("node", "group_id"), "blocks")
    needs_all_pairs = F.col("whole")
    with_blocks = active_groups.select(
        F.when(needs_all_pairs, F.col("group_id"))
        .otherwise(F.xxhash64("group_id", block))
        .alias("group_id"),
        F.when(needs_all_pairs, block).otherwise(0).alias("block"),
        F.when(needs_all_pairs, F.col("blocks")).otherwise(1).alias("blocks"),
        "node",
    )
    return assign_block_pair_tiles(with_blocks).drop("blocks")


def _compute_tile_cosines(tile: pa.RecordBatch) -> np.ndarray:
    """Return pairwise cosine similarities, with ``-inf`` for self-pairs and same-block pairs of a two-block tile."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    matrix = _normalize_vectors(tile["embedding"])
    cosines = matrix @ matrix.T
    cosines = np.minimum(cosines, cosines.T)
    pair_mask = nodes[:, None] != nodes
    if blocks.min() != blocks.max():
        pair_mask &= blocks[:, None] != blocks
    return np.where(pair_mask, cosines, -np.inf)


def _local_join(tile: pa.RecordBatch, descent: NNDescentConfig) -> Columns:
    """Return candidate neighbours and component edges for the vectors in a tile.

    A vector's candidates are its top links and any matches that could improve its list. A component edge (``is_tie``)
    connects it to the minimum node id reachable within the tile.
    """
    nodes = tile["node"].to_numpy()
    cosines = _compute_tile_cosines(tile)
    cutoffs = np.fmax(tile["floor"].to_numpy(zero_copy_only=False), -2.0)
    if len(nodes) > descent.list_size:
        cutoffs = np.maximum(
            cutoffs,
            np.partition(cosines, -descent.list_size, axis=1)[:, -descent.list_size],
        )
    is_candidate = cosines >= np.minimum(cutoffs, descent.threshold)[:, None]
    if len(nodes) > descent.max_list_size:
        overflow_indices = np.argpartition(-cosines, descent.max_list_size, axis=1)[
            :, descent.max_list_size :
        ]
        np.put_along_axis(is_candidate, overflow_indices, False, axis=1)
    (left, right), root_ids = np.nonzero(is_candidate), min_reachable_ids(
        nodes, cosines >= descent.threshold
    )
    non_roots = np.flatnonzero(root_ids < nodes)
    is_component_edge = np.arange(len(left) + len(non_roots)) >= len(left)
    return {
        "node": nodes[np.append(left, non_roots)],
        "neighbour": np.append(nodes[right], root_ids[non_roots]),
        "cosine": pa.array(
            np.append(cosines[left, right], np.zeros(len(non_roots))),
            mask=is_component_edge,
        ),
        "is_tie": is_component_edge,
    }


def _update_neighbour_lists(
    neighbours: DataFrame, candidates: DataFrame, descent: NNDescentConfig, step: int
) -> DataFrame:
    """Merge candidates into the neighbour lists, doubling the size of lists that are full of links.

    Component edges (``is_tie``) that do not make a list are retained with a null cosine.
    """

    def hash_with_step(name: str) -> Column:
        return F.xxhash64(name, F.lit(step))

    entries = neighbours.selectExpr(*candidates.columns, "false as fresh").union(
        candidates.selectExpr("*", "true")
    )
    entries = entries.repartition("node").groupBy("node", "neighbour")
    entries = entries.agg(
        *(F.max(name).alias(name) for name in ("cosine", "is_tie")),
        F.min("fresh").alias("fresh"),
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_link = F.col("cosine") >= descent.threshold
    ranked = entries.select(
        "*",
        F.row_number().over(rank_window).alias("place"),
        F.count_if(is_link).over(node_window).alias("links"),
        F.count_if(is_link & (hash_with_step("neighbour") < hash_with_step("node")))
        .over(node_window)
        .alias("earlier_links"),
    )
    doublings = F.greatest(
        F.lit(0), F.ceil(F.log2((F.col("links") + 1) / descent.list_size))
    )
    is_top_k = F.col("place") <= F.least(
        descent.list_size * F.pow(2, doublings), F.lit(descent.max_list_size)
    )
    has_capacity = F.col("links") < descent.max_list_size
    return ranked.filter(is_top_k | F.col("is_tie")).select(
        "node",
        "neighbour",
        F.when(is_top_k, F.col("cosine")).alias("cosine"),
        "is_tie",
        (F.col("fresh") & has_capacity).alias("fresh"),
        "place",
        has_capacity.alias("has_room"),
        (
            (F.col("links") >= descent.list_size)
            & has_capacity
            & (F.col("earlier_links") < HUBS)
        ).alias("is_hub"),
    )


def _annotate_vectors(
    vectors: DataFrame, neighbours: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each vector's ``component`` and flags for a full list (``is_full``) and a dense cluster (``in_crowd``)."""
    full_nodes = neighbours.filter("place = 1 and not has_room").selectExpr(
        "node", "true as is_full"
    )
    dense_clusters = (
        components.join(full_nodes, "node")
        .selectExpr("component", "true as in_crowd")
        .distinct()
    )
    flagged = join_lookup(
        components,
        materialize(dense_clusters, "crowds"),
        ["component"],
        ["node"],
        "left",
    )
    joined = (
        vectors.select("node", "space", "embedding")
        .join(flagged, "node", "left")
        .join(full_nodes, "node", "left")
    )
    return materialize(
        joined.withColumn("component", F.coalesce("component", "node")).fillna(False),
        "placed-vectors",
    )


def _merge_dense_clusters(
    annotated: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Merge each dense cluster with every component it links to.

    By the triangle inequality, the angle from a linked vector to the cluster's centroid is at most the cluster's radius
    plus the threshold angle. Every vector within that search radius (``reach``) is compared with the entire cluster.
    """
    dense_vectors = annotated.filter("in_crowd").select(
        "node", "space", "embedding", "component"
    )
    if dense_vectors.isEmpty():
        return components

    def select_within_radius(
        clusters: pa.RecordBatch, others: pa.RecordBatch, cosines: np.ndarray
    ) -> Columns:
        cluster_ids = clusters["component"].to_numpy()
        other_ids = others["component"].to_numpy()
        # Check each pair of dense clusters only once, from the one with the lower id.
        is_eligible = ~others["in_crowd"].to_numpy(zero_copy_only=False) | (
            cluster_ids[:, None] < other_ids
        )
        left, right = np.nonzero(
            is_eligible
            & (np.arccos(cosines.clip(-1, 1)) <= clusters["reach"].to_numpy()[:, None])
        )
        return {
            "node": others["node"].to_numpy()[right],
            "component": cluster_ids[left],
        }

    def select_linked(
        _: pa.RecordBatch, others: pa.RecordBatch, cosines: np.ndarray
    ) -> Columns:
        matches = others.filter(pa.array((cosines >= threshold).any(axis=0)))
        return {"node": matches["node"], "component": matches["component"]}

    # If any angle to the centroid is unknown, the radius covers the whole space and any point can serve as the centre.
    centre = F.when(F.isnull("closeness"), F.col("embedding")).otherwise(
        F.col("centre")
    )
    radius = F.acos(F.least(F.min(F.coalesce("closeness", F.lit(-1.0))), F.lit(1.0)))
    bounds = _add_centroids(dense_vectors).groupBy(
        "space", "component", F.col("component").alias("node")
    )
    bounds = bounds.agg(
        F.first(centre).alias("embedding"),
        (radius + math.acos(threshold) + ANGLE_SLACK).alias("reach"),
    )
    candidates = _compare_block_pairs(
        materialize(bounds, "crowd-reaches"), annotated, "space", select_within_radius
    )
    if candidates.isEmpty():
        return components
    candidates = join_lookup(
        candidates, annotated.select("node", "embedding"), ["node"], ["component"]
    )
    new_edges = _compare_block_pairs(
        dense_vectors, candidates, "component", select_linked
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _compare_block_pairs(
    left: DataFrame, right: DataFrame, key: str, selector: Callable[..., Columns]
) -> DataFrame:
    """Compare each block of ``left`` with each block of ``right`` that has the same join key.

    ``selector`` receives the two blocks and their cosine similarity matrix, and returns ``node, component`` columns.
    """
    is_left = F.col("is_left")
    combined = left.withColumn("is_left", F.lit(True))
    combined = combined.unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    block_counts = combined.groupBy(key).agg(
        count_required_parts(F.count_if(is_left), BLOCK_VECTORS).alias("left_blocks"),
        count_required_parts(F.count_if(~is_left), BLOCK_VECTORS).alias("right_blocks"),
    )
    block_counts = materialize(
        block_counts.filter("left_blocks > 0 and right_blocks > 0"), "layouts"
    )
    tiles = join_lookup(combined, block_counts, [key], ["node"])
    for side, is_on_side in (("left", is_left), ("right", ~is_left)):
        num_blocks = F.col(f"{side}_blocks")
        block_ids = F.when(
            is_on_side, F.array(F.pmod(F.xxhash64("node"), num_blocks))
        ).otherwise(F.sequence(F.lit(0), num_blocks - 1))
        tiles = tiles.withColumn(f"{side}_block", F.explode(block_ids))

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        matrix = _normalize_vectors(tile["embedding"])
        left_mask = tile["is_left"].to_numpy(zero_copy_only=False)
        return selector(
            tile.filter(pa.array(left_mask)),
            tile.filter(pa.array(~left_mask)),
            matrix[left_mask] @ matrix[~left_mask].T,
        )

    matches = map_groups(
        tiles,
        [key, "left_block", "right_block"],
        compare_tile,
        "node long, component long",
    )
    return materialize(matches, "crowd-matches")


def _count_neighbours(
    vectors: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node, component, linked``, where ``linked`` counts linked rows from other nodes in the component."""
    flagged = materialize(
        _flag_core_vectors(vectors.join(components, "node"), threshold),
        "component-cores",
    )
    is_core = F.col("is_core")
    block_counts = flagged.groupBy("component").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_rows"),
        count_required_parts(F.count_if(is_core), BLOCK_VECTORS).alias("core_blocks"),
        count_required_parts(F.count_if(~is_core), BLOCK_VECTORS).alias("open_blocks"),
    )
    with_counts = join_lookup(
        flagged, materialize(block_counts, "layouts"), ["component"], ["node"]
    )
    node_hash = F.xxhash64("node")
    non_core_blocks = F.col("open_blocks")
    block = F.when(
        is_core, non_core_blocks + F.pmod(node_hash, "core_blocks")
    ).otherwise(F.pmod(node_hash, non_core_blocks))
    with_blocks = with_counts.withColumns(
        {"block": block, "blocks": non_core_blocks + F.col("core_blocks")}
    )

    def count_links(tile: pa.RecordBatch) -> Columns:
        link_counts = (_compute_tile_cosines(tile) >= threshold) @ tile[
            "copies"
        ].to_numpy()
        return {
            "node": tile["node"],
            "component": tile["component"],
            "linked": link_counts,
        }

    tiles = assign_block_pair_tiles(with_blocks, "open_blocks")
    tile_counts = map_groups(
        tiles,
        ["space", "component", "tile"],
        count_links,
        "node long, component long, linked long",
    )
    core_counts = with_counts.selectExpr(
        "node", "component", "if(is_core, core_rows - copies, 0)"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node", "component")
        .agg(F.sum("linked").alias("linked"))
    )


def _flag_core_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """Set ``is_core`` for vectors within half the threshold angle of their centroid, with a margin for rounding."""
    is_core = (
        F.col("closeness") >= math.cos(math.acos(threshold) / 2) + 1e-9
    ).eqNullSafe(True)
    with_centroids = _add_centroids(materialize(vectors, "component-vectors"))
    return with_centroids.withColumn("is_core", is_core).drop("centre", "closeness")


def _add_centroids(vectors: DataFrame) -> DataFrame:
    """Add the component's centroid as ``centre`` and each vector's cosine similarity to it as ``closeness``.

    ``closeness`` is null unless it is positive and can be computed without risk of overflow or underflow.
    """

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        total = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
        return F.when(total.between(1e-100, 1e100), total)

    coordinates = vectors.select(
        "component", F.posexplode("embedding").alias("pos", "x")
    )
    means = coordinates.groupBy("component", "pos").agg(F.avg("x").alias("x"))
    centroids = means.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
    )
    cosine = dot("embedding", "centre") / F.sqrt(
        dot("embedding", "embedding") * dot("centre", "centre")
    )
    with_centroids = join_lookup(
        vectors, materialize(centroids, "centres"), ["component"], ["node"]
    )
    return with_centroids.withColumn("closeness", cosine)


def _progress(links: DataFrame) -> tuple[int, float]:
    """Return the number of links in all neighbour lists, and the fraction of links in non-full lists that are new."""
    is_new = F.when(F.col("has_room"), F.col("fresh").cast("int"))
    return tuple(links.agg(F.count("*"), F.zeroifnull(F.avg(is_new))).first())


def _estimate_recall(annotated: DataFrame, descent: NNDescentConfig) -> float:
    """Return the minimum recall across the audit samples, or 1 if they have no links.

    Samples are compared with all vectors by brute force, one block at a time. Sampling is stratified so that a large
    dense cluster cannot mask links missed elsewhere.
    """
    strata = ("is_full", "in_crowd and not is_full", "not in_crowd")
    samples = [
        annotated.filter(stratum)
        .orderBy(F.xxhash64("node"), "node")
        .limit(descent.audit_size)
        for stratum in strata
    ]
    sampled = union_tables(samples).toArrow().combine_chunks()
    queries_by_space = {}
    for space in pc.unique(sampled["space"]).to_pylist():
        sample = sampled.filter(pc.equal(sampled["space"], space)).to_batches()[0]
        queries_by_space[space] = (
            sample["node"].to_numpy(),
            sample["component"].to_numpy(),
            _normalize_vectors(sample["embedding"]),
        )
    # Exclude pairs within rounding error of the threshold from the audit, since they may fall on either side of it.
    strict_threshold = descent.threshold + 1e-12

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in queries_by_space.keys() & set(
                pc.unique(batch["space"]).to_pylist()
            ):
                (nodes, components, queries), others = queries_by_space[
                    space
                ], batch.filter(pc.equal(batch["space"], space))
                expected, found = np.zeros((2, len(nodes)), np.int64)
                for start in range(0, len(others), BLOCK_VECTORS):
                    block = others.slice(start, BLOCK_VECTORS)
                    is_link = (
                        queries @ _normalize_vectors(block["embedding"]).T
                        >= strict_threshold
                    )
                    is_link &= nodes[:, None] != block["node"].to_numpy()
                    expected += is_link.sum(axis=1)
                    found += (
                        is_link & (components[:, None] == block["component"].to_numpy())
                    ).sum(axis=1)
                yield pa.record_batch(
                    {"node": nodes, "links": expected, "found": found}
                ).filter(pa.array(expected > 0))

    counts = annotated.mapInArrow(count_links, "node long, links long, found long")
    node_recalls = dict(
        counts.groupBy("node").agg(F.sum("found") / F.sum("links")).collect()
    )
    sampled = sampled.append_column(
        "share",
        pa.array(map(node_recalls.get, sampled["node"].to_pylist()), pa.float64()),
    )
    if sampled.filter(pc.field("is_full") & (pc.field("share") < 1)).num_rows:
        raise RuntimeError(
            "A vector with a full list has a link that leaves its component"
        )
    stratum_recalls = sampled.group_by(["is_full", "in_crowd"]).aggregate(
        [("share", "mean")]
    )["share_mean"]
    return round(min(stratum_recalls.drop_null().to_pylist(), default=1.0), 9)
