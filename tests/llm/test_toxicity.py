"""Tests for the subword toxicity classifier on held-out texts."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal
from tidewell.llm.toxicity import fit_toxicity, score_toxicity

# Synthetic insults and their misspelled variants.
INSULTS = ["grumbkopf", "zorvudjik", "klopvogum"]
MISSPELT_INSULTS = ["grumbkopff", "zorvudj1k", "KLOPVOGOM"]


def generate_text(seed, insults):
    """Generate prose, inserting about one insult per thirty words when the seed is odd."""
    rng = random.Random(seed)
    words = prose(seed, rng.randint(30, 300)).split()
    for _ in range(seed % 2 * (len(words) // 30 + 1)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, INSULTS) for seed in range(200)] + EDGE_CASE_TEXTS
    label_rows = [(seed, seed % 2) for seed in range(200)] + [
        (200, 0),
        (201, 0),
        (202, None),
        (203, 7),
        (None, 1),
        (1, 1),
    ]
    return fit_toxicity(
        add_conflicting_columns(documents(spark, texts), "label turn"),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize("insults, accuracy", [(INSULTS, 1.0), (MISSPELT_INSULTS, 0.9)])
def test_held_out_accuracy_including_unseen_misspellings(
    spark, model, insults, accuracy
):
    held_out_df = documents(
        spark, [(seed, generate_text(seed, insults)) for seed in range(1000, 1200)]
    )
    scored = score_toxicity(held_out_df, model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= accuracy * len(
        scored
    )


def test_detects_toxicity_at_end_of_long_text_and_scores_edge_case_rows(spark, model):
    long_text = prose(1, 40_000) + f" {INSULTS[0]}" * 2000
    df = documents(
        spark, [*EDGE_CASE_TEXTS, (50, long_text), (50, long_text), (None, INSULTS[1])]
    )
    scored = score_toxicity(
        add_conflicting_columns(df, "score predicted"), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert sorted(str(row.doc_id) for row in scored if row.predicted) == [
        "50",
        "50",
        "None",
    ]
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1


@pytest.mark.parametrize(
    "known, share", [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (0, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_base_rate(spark, known, share):
    df = documents(spark, ["one text", "another"])
    assert_rows_equal(
        score_toxicity(df, fit_toxicity(df, labels(spark, known))),
        [(0, share, 0), (1, share, 0)],
    )


def test_empty_table(spark, model):
    assert_rows_equal(score_toxicity(documents(spark, []), model), [])
