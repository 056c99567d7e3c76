"""Test exact deduplication (a tree merge of digest runs) against a dict-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_rows_equal
from tidewell.llm import exact_copies
from tidewell.llm.exact_copies import drop_exact_duplicates, group_exact_duplicates

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "Same",
    "same ",
    *("same" if n % 3 == 0 else f"text {n % 150}" for n in range(400)),
]
RECORDS = [
    *enumerate(TEXTS),
    (3, "x"),
    (-(2**63), "far"),
    (2**63 - 1, "far"),
    (None, "same"),
]


def reference_exact_groups(records, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        if doc_id is not None:
            ids_by_text[text or ""].append(doc_id)
    for doc_id, text in records:
        group = [None] if doc_id is None else ids_by_text[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, choose(group), len(group), doc_id == choose(group), digest


@pytest.mark.parametrize(
    "keep, choose, fan_in, partitions",
    [("smallest", min, 2, 11), ("largest", max, 3, 9), ("largest", max, 8, 1)],
)
def test_groups_match_reference_for_any_merge_tree(
    spark, monkeypatch, keep, choose, fan_in, partitions
):
    monkeypatch.setattr(exact_copies, "MERGE_RECORDS", 25)
    df = add_conflicting_columns(
        documents(spark, RECORDS, partitions), "key node rows kept keep_id"
    )
    assert_rows_equal(
        group_exact_duplicates(df, keep, fan_in),
        reference_exact_groups(RECORDS, choose),
    )


def test_secondary_hashes_resolve_digest_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "_digest", lambda text: F.lit(bytes(32)))
    actual_df = group_exact_duplicates(documents(spark, RECORDS)).drop("text_sha256")
    assert_rows_equal(
        actual_df, [row[:4] for row in reference_exact_groups(RECORDS, min)]
    )


def test_raises_when_distinct_texts_collide_on_all_hashes(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "_key", lambda text: F.lit(bytes(48)))
    with pytest.raises(RuntimeError, match="Different texts"):
        group_exact_duplicates(documents(spark, ["one", "two"]))


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    records = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (1, "own text"),
        (3, None),
        (4, ""),
        (None, "a"),
    ]
    deduplicated_df = drop_exact_duplicates(
        add_conflicting_columns(documents(spark, records), "digest kept row"), "largest"
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (*record, *["clash"] * 3)
            for record in [(2, "a"), (1, "own text"), (4, ""), (None, "a")]
        ],
    )


def test_empty_table(spark):
    assert_rows_equal(group_exact_duplicates(documents(spark, [])), [])
