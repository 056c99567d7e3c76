"""Tests for BPE-dropout, using round trips and SentencePiece as the reference implementation."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import evaluate_column_function
from tidewell.llm import segmentation
from tidewell.llm.segmentation import decode, encode, encode_documents, load_bpe_model

TEXTS = [
    *(prose(seed, 150, language) for seed, language in enumerate(SYLLABLES)),
    "  The quick brown fox;   jumped\n\nover <s> 12345 <0x41> lazy dogs. ",
    "internationalization" * 6 + " " * 70 + "=" * 131,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return load_bpe_model(path)


def collect_token_ids(spark, model, texts, partitions=3, **options):
    encoded = encode_documents(
        documents(spark, texts, partitions), model, **options
    ).collect()
    return [row.ids for row in sorted(encoded)]


def test_token_ids_match_sentencepiece_without_dropout(spark, model, path):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [text.replace("▁", "") for text in TEXTS if text is not None]
    assert collect_token_ids(
        spark, model, texts, dropout=0
    ) == reference_tokenizer.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_texts_round_trip_through_decode_and_sentencepiece(spark, model, path, dropout):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = collect_token_ids(spark, model, TEXTS, dropout=dropout)
    assert (
        evaluate_column_function(
            spark, lambda column: decode(column, model), ids, "ids array<int>"
        )
        == TEXTS
    )
    assert [
        reference_tokenizer.decode(token_ids) for token_ids in ids if token_ids
    ] == [text for text in TEXTS if text]


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(spark, model):
    duplicate_texts = [TEXTS[0]] * 5
    baseline_ids = collect_token_ids(spark, model, duplicate_texts)
    assert (
        len(
            set(
                map(
                    tuple,
                    baseline_ids
                    + collect_token_ids(spark, model, duplicate_texts, seed=1),
                )
            )
        )
        == 10
    )
    assert (
        collect_token_ids(spark, model, duplicate_texts, partitions=1) == baseline_ids
    )
    keyed_texts = [(text, key) for key, text in enumerate(duplicate_texts)]
    assert (
        evaluate_column_function(
            spark,
            lambda text, key: encode(text, key, model),
            keyed_texts,
            "text string, key long",
        )
        == baseline_ids
    )


def test_merge_skip_rate_matches_dropout(spark, model):
    (ids,) = collect_token_ids(spark, model, [" ".join("a" * 10_000)], dropout=0.25)
    assert len(ids) == pytest.approx(12_500, abs=200)


def test_heap_and_vectorized_merging_produce_same_ids(spark, model, monkeypatch):
    vectorized_ids = collect_token_ids(spark, model, TEXTS[:5], dropout=0.3)
    monkeypatch.setattr(segmentation, "SIDE_BY_SIDE_CHARACTERS", 1)
    assert collect_token_ids(spark, model, TEXTS[:5], dropout=0.3) == vectorized_ids


def test_handles_edge_case_rows_and_invalid_token_ids(spark, model):
    df = add_conflicting_columns(
        documents(spark, [None, "", (2, "twice"), (2, "twice"), (None, "no id")]),
        "ids text_hash",
    )
    encoded = encode_documents(df, model).orderBy("doc_id").collect()
    assert [tuple(row) for row in encoded[1:3]] == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]
    assert encoded[3] == encoded[4] and all(row.lossless for row in encoded)
    invalid_ids = [[1, None, -5, 10**6, 2], [int(model.byte_ids[0xFF])]]
    assert evaluate_column_function(
        spark, lambda column: decode(column, model), invalid_ids, "ids array<int>"
    ) == ["", "�"]


def test_handles_empty_input_and_rejects_invalid_dropout(spark, model):
    assert collect_token_ids(spark, model, []) == []
    with pytest.raises(ValueError):
        encode(F.col("text"), F.col("doc_id"), model, dropout=2)
