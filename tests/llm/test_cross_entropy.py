"""Test cross-entropy difference scores against reference n-gram models refit for each document."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_rows_equal
from tidewell.llm import cross_entropy
from tidewell.llm.cross_entropy import cross_entropy_difference


def extract_ngrams(tokens, order):
    """Return the n-grams ending at each token, for n from 1 to ``order``."""
    padded = [b"", *tokens]
    return [
        [(n, *padded[max(end - n, 0) : end]) for n in range(1, order + 1)]
        for end in range(2, len(padded) + 1)
    ]


def bits(doc_ngrams, corpus, vocab_size, weights):
    ngram_counts = Counter(
        ngram for doc in corpus for token_ngrams in doc for ngram in token_ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    total_bits = 0.0
    for token_ngrams in doc_ngrams:
        probability = 1 / vocab_size
        for weight, ngram in zip(weights, token_ngrams):
            if context_counts[ngram[:-1]]:
                probability = (
                    weight * ngram_counts[ngram] / context_counts[ngram[:-1]]
                    + (1 - weight) * probability
                )
        total_bits -= math.log2(probability)
    return total_bits / len(doc_ngrams)


@pytest.mark.parametrize("weights", [(0.9, 0.3), (0.8, 0.4, 0.2)])
def test_scores_match_reference_across_blocks(spark, monkeypatch, weights):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 1500)
    texts = [
        *(prose(seed, 40) for seed in range(25)),
        *EDGE_CASE_TEXTS[:-1],
        "Th, (TH) th. " * 50,
    ]
    records = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    tokens = [
        [*re.findall(rb'[^\s.,;:"()]+', (text or "").encode().lower()), b""]
        for _, text in records
    ]
    corpus = [extract_ngrams(doc_tokens, len(weights)) for doc_tokens in tokens]
    vocab_size = len(set().union(*tokens))
    in_target = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in records]
    expected = []
    for i, (doc_id, _) in enumerate(records):
        train_indices = [j for j in range(len(records)) if j != i]
        target_entropy = bits(
            corpus[i],
            [corpus[j] for j in train_indices if in_target[j]],
            vocab_size,
            weights,
        )
        background_entropy = bits(
            corpus[i], [corpus[j] for j in train_indices], vocab_size, weights
        )
        expected.append(
            (
                doc_id,
                in_target[i],
                len(tokens[i]),
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            )
        )
    df = add_conflicting_columns(documents(spark, records), "block in_target score")
    assert_rows_equal(
        cross_entropy_difference(df, F.col("doc_id") % 3 == 0, weights), expected
    )


def test_held_out_in_domain_texts_score_lowest_regardless_of_length(spark):
    texts = [
        prose(seed, 50_000 if seed == 118 else 100, ["north", "south"][seed % 2])
        for seed in range(120)
    ]
    in_target = (F.col("doc_id") % 2 == 0) & (F.col("doc_id") < 80)
    actual = (
        cross_entropy_difference(documents(spark, texts), in_target)
        .filter("doc_id >= 80")
        .collect()
    )
    assert max(row.score for row in actual if row.doc_id % 2 == 0) < min(
        row.score for row in actual if row.doc_id % 2
    )
    assert max(row.n_tokens for row in actual) == 50_001


def test_untrained_models_are_uniform_and_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        cross_entropy_difference(documents(spark, ["a b c"]), F.lit(False)),
        [(0, False, 4, 2.0, 2.0, 0.0)],
    )
    assert_rows_equal(cross_entropy_difference(documents(spark, []), F.lit(True)), [])
