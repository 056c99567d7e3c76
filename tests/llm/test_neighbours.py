"""Test NN-descent against a brute-force cosine similarity search."""

import numpy as np
import pytest

from tests.llm.brute_force import components
from tests.llm.corpora import add_conflicting_columns
from tests.support import INF, NAN, assert_rows_equal, rows
from tidewell.llm import neighbours
from tidewell.llm.neighbours import (
    NNDescentConfig,
    build_neighbour_graph,
    find_near_duplicate_vectors,
)
from tidewell.session import literal_table

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_embeddings_df(spark, matrix):
    return literal_table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())],
        SCHEMA,
    )


def reference_similar_pairs(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        (left, right)
        for left, right in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93).tolist()
        if left != right
    }


def test_finds_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1200, 32))
    matrix = np.vstack(
        [originals, originals[:400] + 0.38 * rng.standard_normal((400, 32))]
    )
    graph = build_neighbour_graph(make_embeddings_df(spark, matrix))
    expected = reference_similar_pairs(matrix)
    actual = set(rows(graph.links.select("node", "neighbour")))
    assert 200 < len(expected) < 700 and actual <= expected
    assert (
        graph.recall == pytest.approx(len(actual) / len(expected))
        and graph.recall >= 0.97
    )


def test_degrees_are_exact_for_clusters_exceeding_neighbour_list_and_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 48)
    rng = np.random.default_rng(2)
    noise_scales = np.repeat([0.05, 0.25], [150, 100])[:, None]
    cluster = np.ones(16) + noise_scales * rng.standard_normal((250, 16))
    angles = np.arange(12) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    matrix = rng.permutation(
        np.vstack([cluster, cluster[:20], chain, rng.standard_normal((100, 16))])
    )
    edges = reference_similar_pairs(matrix)
    degrees = np.bincount([left for left, _ in edges], minlength=len(matrix)).tolist()
    component_ids = components(range(len(matrix)), edges)
    expected = [
        (node, degrees[node], component_ids[node], component_ids[node] == node, 1.0)
        for node in component_ids
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, matrix)), expected
    )


def test_saturated_neighbour_lists_grow_to_limit_and_preserve_connectivity(spark):
    rng = np.random.default_rng(4)
    small_cluster = -np.ones((20, 16))
    large_cluster = np.ones((120, 16))
    large_cluster[:60, 0] = 2
    graph = build_neighbour_graph(
        make_embeddings_df(
            spark,
            np.vstack([small_cluster, large_cluster])
            + 0.01 * rng.standard_normal((140, 16)),
        )
    )
    assert_rows_equal(
        graph.links.groupBy("node").count(),
        [(node, 19 if node < 20 else 32) for node in range(140)],
    )
    assert_rows_equal(
        graph.components, [(node, 0 if node < 20 else 20) for node in range(140)]
    )


def test_clusters_joined_by_single_edge_form_one_component(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 48)
    # The last two vectors bridge the first two clusters just above the threshold. The third cluster is just below it.
    angles = np.append(np.repeat([0, 0.47, -0.39], [600, 600, 100]), [0.05, 0.42])
    noise = 0.002 * np.random.default_rng(5).standard_normal((len(angles), 14))
    matrix = np.column_stack([np.cos(angles), np.sin(angles), noise])
    edges = reference_similar_pairs(matrix)
    cluster_ids = np.digitize(angles, [-0.2, 0.2])
    assert {
        (left, right) for left, right in edges if cluster_ids[left] < cluster_ids[right]
    } == {(1300, 1301)}
    degrees = np.bincount([left for left, _ in edges]).tolist()
    expected = [
        (node, degree, 0 if cluster_ids[node] else 1200)
        for node, degree in enumerate(degrees)
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(make_embeddings_df(spark, matrix)).select(
            "vec_id", "n_links", "component_id"
        ),
        expected,
    )


def test_dense_cluster_does_not_stop_search_for_isolated_pairs(spark, monkeypatch):
    # Use as many hyperplanes as a large table would, so that a pair rarely shares a leaf.
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 1)
    rng = np.random.default_rng(6)
    planes = np.linalg.qr(rng.standard_normal((20, 64, 2))).Q
    pairs = [planes @ [1, 0], planes @ [np.cos(0.37), np.sin(0.37)]]
    matrix = np.vstack(
        [
            *pairs,
            rng.standard_normal((960, 64)),
            1 + 0.01 * rng.standard_normal((500, 64)),
        ]
    )
    actual_df = find_near_duplicate_vectors(make_embeddings_df(spark, matrix)).filter(
        "vec_id < 40"
    )
    assert_rows_equal(
        actual_df, [(node, 1, node % 20, node < 20, 1.0) for node in range(40)]
    )


def test_audit_checks_all_edges_of_nodes_with_full_neighbour_lists(spark, monkeypatch):
    # Even with the cluster split into two components, every neighbour list is still full of true edges.
    split_components_df = literal_table(
        spark,
        [(node, node // 50 * 50) for node in range(100)],
        "node long, component long",
    )
    monkeypatch.setattr(
        neighbours, "connected_components", lambda edges: split_components_df
    )
    matrix = 1 + 0.01 * np.random.default_rng(7).standard_normal((100, 16))
    with pytest.raises(RuntimeError, match="full list"):
        build_neighbour_graph(make_embeddings_df(spark, matrix))


def test_edge_case_rows(spark):
    connected_rows = [
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e299], 0),
        (3, [1e-300, 0.0], 0),
        (3, [1e-300, 0.0], 0),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 0.0]]
    isolated_rows = [
        (10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 1),
        (33, [1.0, 0.0, 0.0], 0),
    ]
    isolated_rows += [(34, [-1.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    df = add_conflicting_columns(
        literal_table(spark, connected_rows + isolated_rows, SCHEMA),
        "node digest space n_links kept",
    )
    expected = [(vec_id, 3, 1, vec_id == 1, 1.0) for vec_id, *_ in connected_rows]
    assert_rows_equal(
        find_near_duplicate_vectors(df),
        expected + [(vec_id, 0, vec_id, True, 1.0) for vec_id, *_ in isolated_rows],
    )


def test_raises_when_recall_audit_fails(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 1e-6)
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((50, 32))
    matrix = np.vstack([originals, originals + 0.3 * rng.standard_normal((50, 32))])
    with pytest.raises(RuntimeError, match="Recall"):
        build_neighbour_graph(
            make_embeddings_df(spark, matrix), NNDescentConfig(max_steps=1)
        )


def test_empty_table(spark):
    assert_rows_equal(find_near_duplicate_vectors(literal_table(spark, [], SCHEMA)), [])
