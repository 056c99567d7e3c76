"""Test the Jaccard similarity join against a brute-force reference implementation."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import components, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewell.llm import frames, jaccard
from tidewell.llm.jaccard import (
    SimilarityConfig,
    hash_shingles,
    compute_signatures,
    find_similar_components,
    find_similar_pairs,
)


def generate_near_duplicate_texts():
    """Generate texts of varying length, plus edited, truncated and uppercased copies on both sides of any threshold."""
    texts = []
    for seed, size in enumerate(
        [1, 2, 3, 4, 5, 6, 8, 11, 13, 19, 28, 41, 60, 90, 133, 200, 450]
    ):
        text = prose(seed, size)
        texts += [
            text,
            text.upper(),
            *(
                apply_random_edits(text, seed * 10 + n_edits, n_edits)
                for n_edits in (1, 2, 4, 7)
            ),
        ]
        texts += [
            " ".join(text.split()[: size * percent // 100])
            for percent in (80, 85, 90, 95)
        ]
    return texts


def reference_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    return [
        (left, right, len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def reference_components(texts, similarity):
    component_ids = components(
        range(len(texts)), reference_similar_pairs(texts, similarity)
    )
    return [
        (doc_id, len(shingles(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 30),
        SimilarityConfig(2, 60),
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80),
    ],
)
def test_signature_overlap_of_similar_pairs_exceeds_both_spare_counts(similarity):
    texts = generate_near_duplicate_texts()
    signatures = compute_signatures(
        np.arange(len(texts)),
        *hash_shingles(pa.array(texts), similarity.words),
        similarity,
    )
    for left, right, _ in reference_similar_pairs(texts, similarity):
        band = min(
            signatures[signatures["doc_id"] == doc_id]["band"].max()
            for doc_id in (left, right)
        )
        a, b = (
            signatures[(signatures["doc_id"] == doc_id) & (signatures["band"] == band)]
            for doc_id in (left, right)
        )
        assert len(np.intersect1d(a["signature"], b["signature"])) > max(
            a["spare"][0], b["spare"][0]
        )


def test_components_match_reference_for_edge_cases_and_pair_at_threshold(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        *generate_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    df = add_conflicting_columns(
        documents(spark, texts), "n_shingles component_id digest set_id block"
    )
    expected = reference_components(texts, SimilarityConfig(3, 90))
    assert expected[1] == (1, 9, 0)
    assert_rows_equal(find_similar_components(df, SimilarityConfig(3, 90)), expected)


def test_cluster_spanning_multiple_blocks_loses_no_edges(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 8 * jaccard.LEAST_WEIGHT)
    passage = prose(0, 120)
    texts = [apply_random_edits(passage, seed, 1) for seed in range(60)]
    # These texts resemble the main cluster, but each meets the threshold only with its own near-duplicate.
    near_misses = [f"{passage} {prose(seed, 34, 'south')}" for seed in range(40)]
    texts += near_misses + [f"{text} more" for text in near_misses]
    random.Random(1).shuffle(texts)
    expected = reference_components(texts, SimilarityConfig())
    assert len({component for *_, component in expected}) == 41
    assert_rows_equal(find_similar_components(documents(spark, texts)), expected)


def test_finds_similar_texts_across_signature_batches(spark, monkeypatch):
    monkeypatch.setattr(frames, "THIN_SLICE_BYTES", 300)
    texts = [*generate_near_duplicate_texts(), *EDGE_CASE_TEXTS]
    random.Random(2).shuffle(texts)
    assert_rows_equal(
        find_similar_components(documents(spark, texts, partitions=1)),
        reference_components(texts, SimilarityConfig()),
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts()
    pairs_df, members_df = find_similar_pairs(documents(spark, texts))
    shingle_sets = [shingles(text, 5) for text in texts]
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else None
        for shingle_set in shingle_sets
    ]
    assert_rows_equal(
        members_df,
        [
            (doc_id, len(shingle_set), set_ids[doc_id])
            for doc_id, shingle_set in enumerate(shingle_sets)
        ],
    )
    assert_rows_equal(
        pairs_df,
        [
            pair
            for pair in reference_similar_pairs(texts, SimilarityConfig())
            if pair[0] in set_ids and pair[1] in set_ids
        ],
    )


def test_duplicate_and_null_ids(spark):
    text_a, text_b = "a b c d e f", "u v w x y z"
    records = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (3, text_a),
        (None, text_a),
    ]
    expected = [(doc_id, 2, doc_id and 3) for doc_id, _ in records]
    assert_rows_equal(find_similar_components(documents(spark, records)), expected)


def test_empty_table_and_invalid_config(spark):
    assert_rows_equal(find_similar_components(documents(spark, [])), [])
    with pytest.raises(ValueError):
        SimilarityConfig(3, 0)
