"""Tests for quality classification on held-out texts and site-level score shrinkage."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labels,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, evaluate_column_function
from tidewell.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    extract_host_and_path,
)
from tidewell.session import literal_table

SITE_DOCUMENT_SCHEMA = "doc_id long, text string, site string, section string"
HOST_AND_PATH = "site", "section"


def collect_quality_scores(spark, records, model):
    df = add_conflicting_columns(
        literal_table(spark, records, SITE_DOCUMENT_SCHEMA),
        "host path evidence score kept",
    )
    return score_quality(df, model, *map(F.col, HOST_AND_PATH)).collect()


def text_of(seed):
    return (junk if seed % 5 == 0 else prose)(seed, 40 + seed % 200)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(seed, int(seed % 5 > 0)) for seed in range(300)] + [
        (300, 0),
        (301, None),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        documents(spark, [*map(text_of, range(300)), *EDGE_CASE_TEXTS]),
        labels(spark, label_rows),
    )


def test_drops_held_out_junk_and_keeps_prose_regardless_of_site(spark, model):
    records = [
        (seed, text_of(seed), f"site {seed % 5 == 0}", None)
        for seed in range(1000, 1200)
    ]
    records += [
        (1, prose(1, 100), "site True", None),
        (5, junk(5, 100), "site False", None),
    ]
    assert all(
        row.kept == (row.doc_id % 5 > 0)
        for row in collect_quality_scores(spark, records, model)
    )


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_corpus_rate(
    spark, model
):
    # This model uses only length: three words are neutral, one word is low quality and fifteen are high quality.
    length_model = QualityModel(
        np.eye(len(model.weights))[-1] * 20, -20 * math.log(4), 0.5
    )
    good, bad, ambiguous = "w " * 15, "w", "w w w"
    sites = [
        ("fine", "a", 60, 0),
        ("fine", "b", 0, 8),
        ("poor", "a", 0, 60),
        ("tiny", "a", 0, 1),
        ("mixed", "a", 9, 0),
    ]
    records = [
        (None, text, host, path)
        for host, path, n_good, n_bad in sites
        for text in [good] * n_good + [bad] * n_bad
    ]
    test_sites = [
        ("fine", "a"),
        ("fine", "new"),
        ("unseen", "a"),
        ("tiny", "a"),
        ("fine", "b"),
        ("poor", "a"),
    ]
    records += [(doc_id, ambiguous, *site) for doc_id, site in enumerate(test_sites)]
    scored = sorted(
        row
        for row in collect_quality_scores(spark, records, length_model)
        if row.doc_id is not None
    )
    assert [row.score for row in scored] == sorted(
        (row.score for row in scored), reverse=True
    )
    assert [row.score for row in scored] == pytest.approx(
        [row.path_rate for row in scored]
    )
    assert (
        scored[0].score > 0.9
        and scored[2].score == pytest.approx(0.5, abs=1e-4)
        and scored[-1].score < 0.1
    )


def test_scores_edge_case_rows(spark, model):
    records = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, None, "lone", "")]
    scored = collect_quality_scores(spark, records, model)
    assert len(scored) == len(records) and all(
        0 <= row.score <= 1 and 0 < row.path_rate < 1 for row in scored
    )
    blank_rows = {
        (row.doc_id, row.score, row.kept) for row in scored if row.evidence is None
    }
    assert blank_rows == {(doc_id, 0, False) for doc_id in (0, 1, 2, None)}


def test_drop_low_quality_handles_duplicate_and_null_ids(spark, model):
    good_records = [(1, prose(1, 90), "a", "b"), (None, prose(2, 90), "a", "b")]
    df = literal_table(
        spark,
        [*good_records, (1, junk(1, 90), "a", "b"), (None, junk(2, 90), "a", "b")],
        SITE_DOCUMENT_SCHEMA,
    )
    filtered_df = drop_low_quality(
        add_conflicting_columns(df, "text_hash"), model, *map(F.col, HOST_AND_PATH)
    )
    assert_rows_equal(filtered_df, [(*record, "clash") for record in good_records])


def test_model_without_labels_keeps_texts_and_handles_empty_input(spark):
    untrained_model = fit_quality_model(documents(spark, []), labels(spark, []))
    assert [
        (row.score, row.kept)
        for row in collect_quality_scores(
            spark, [(1, junk(1, 50), "a", "b")], untrained_model
        )
    ] == [(0.5, True)]
    assert collect_quality_scores(spark, [], untrained_model) == []


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://Blog.Example.org/news/1?page=2",
        "http://example.org/index.html",
        "not an address",
        None,
    ]
    actual = evaluate_column_function(
        spark, lambda url: F.array(*extract_host_and_path(url)), urls
    )
    assert actual == [
        ["blog.example.org", "news"],
        ["example.org", ""],
        [None, None],
        [None, None],
    ]
