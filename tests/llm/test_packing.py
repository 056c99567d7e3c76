"""Test chunking against direct tokenizer output, and sequence packing against its capacity constraints."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import assert_rows_equal, rows
from tidewell.llm import packing
from tidewell.llm.packing import (
    TOKEN,
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from tidewell.llm.queries import build_packing_plan


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "MAX_REMEMBERED_BYTES", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 500, "west"),
        "a " * 63,
        "a " * 64,
        "it 's it's<|endoftext|> ́x \x1c\x85 ΟΣ Σ",
    ]
    texts += [
        "Word, word. WORD?! word' word's l'été J\u030c, <|ENDOFTEXT|> 3rd. ×, Ærø; a.b."
    ]
    records = [*enumerate(texts), (3, "x"), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN
        )
        chunks = [
            (start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]
        expected += [
            (doc_id, start // 64, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    df = add_conflicting_columns(documents(spark, records), "ids piece length")
    assert_rows_equal(tokenize_and_chunk(df, tokenizer_path(name), 64), expected)


def test_best_fit_respects_capacity_limits_and_weights():
    def assign_sequences(lengths, **limits):
        return pack_best_fit(np.array(lengths), SequenceCapacity(10, **limits))[
            0
        ].tolist()

    assert assign_sequences([6, 7, 3, 4]) == [0, 1, 1, 0]
    assert assign_sequences([7, 7, 3]) == [0, 1, 0]
    assert assign_sequences([2, 2, 2], documents=2) == [0, 0, 1]
    assert assign_sequences([8, 5, 5, 3, 1], attention=40) == [0, 1, 2, 1, 1]
    assert assign_sequences([2, 2, 2, 8, 1]) == [0, 0, 0, 1, 1]
    assert assign_sequences([2, 2, 2, 8, 1], documents=4, weights=(1, 1, 0)) == [
        0,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(128), SequenceCapacity(128, documents=3, attention=6000)],
)
def test_sequences_are_contiguous_within_capacity_and_independent_of_partitioning(
    spark, capacity
):
    texts = [prose(seed, seed * 37 % 90) for seed in range(500)]
    chunks_df = tokenize_and_chunk(
        documents(spark, [*texts, (7, texts[7]), (None, None)]),
        tokenizer_path(),
        capacity.tokens,
    )
    packed_df = pack_chunks(
        add_conflicting_columns(chunks_df, "offset sequence_id"),
        capacity,
        shard_pieces=200,
    )
    assert_rows_equal(packed_df.select(*chunks_df.columns), rows(chunks_df))
    assert_rows_equal(
        pack_chunks(chunks_df.repartition(5), capacity, shard_pieces=200),
        rows(packed_df),
    )
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    sequence_usage = [
        np.sum([(row.length, 1, row.length**2) for row in chunks], axis=0)
        for chunks in sequences.values()
    ]
    assert all(
        usage[1] == 1 or (usage <= capacity.limits()).all() for usage in sequence_usage
    )
    if capacity == SequenceCapacity(128):
        assert len(sequences) <= 1.03 * sum(usage[0] for usage in sequence_usage) / 128
    expected = [
        (sequence_id, b"".join(row.ids for row in chunks))
        for sequence_id, chunks in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_empty_table(spark):
    plan_df = build_packing_plan(documents(spark, []))
    assert plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(plan_df, [])
