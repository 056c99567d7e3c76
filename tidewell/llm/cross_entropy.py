"""Score documents by the cross-entropy difference between two language models.

Implements Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The target model is
trained on the in-domain documents and the background model on all documents. Both use the same vocabulary (every
word in the corpus), n-gram order and interpolation weights.

The models are not pruned, so they grow with the corpus and are never collected. Documents are hash-partitioned into
blocks. Each block sends its n-gram counts to shards, each shard sums them and returns corpus totals for only the
n-grams that block sent, and the block then scores its documents. Pre-aggregation avoids skew: a shard receives one
record per n-gram per block, however frequent the n-gram is. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrays import (
    make_byte_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from tidewell.llm.frames import Columns, map_groups, map_text_batches
from tidewell.llm.records import split_into_shards, compress_records, decompress_records
from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)

# Target bytes of text per block. Each document adds ROW_BYTES of overhead to the size estimate.
BLOCK_BYTES = 5 << 20
ROW_BYTES = 16

_SEPARATORS = make_byte_mask(b' \t\n\v\f\r.,;:"()')
_COUNTED = np.dtype([("key", "u8"), ("target", "u4"), ("background", "u4")])
_TOTALS = np.dtype([("target", "i8"), ("background", "i8")])
_MESSAGES = "block long, shard long, records binary"
_SCORES = "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double"


class _CorpusStats(NamedTuple):
    """Vocabulary size and the total token count of each model's training documents."""

    vocabulary: int
    target: int
    background: int


def cross_entropy_difference(
    documents: DataFrame, in_target: Column, weights: Sequence[float] = (0.9, 0.3)
) -> DataFrame:
    """Return ``doc_id, in_target, n_tokens, target_bits, background_bits, score`` for every row, regardless of its ID.

    The bits columns are the mean loss per token. ``score`` is target minus background, so lower scores are closer to
    the target domain. Tokens are ASCII-lowercased words without common punctuation, plus one end-of-sequence (EOS)
    token; null or empty text has only the EOS token. A null ``in_target`` is treated as false.

    ``weights`` has one interpolation weight per n-gram order, starting with unigrams. The remaining probability mass
    goes to the next lower order, and finally to the uniform distribution. An unseen context backs off entirely, so a
    model with no documents is uniform. Scoring is leave-one-out: it excludes a row's counts, but not its duplicates'.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError("Give one weight per order, each at least 0 and below 1")
    target_flag = F.coalesce(in_target, F.lit(False)).alias("in_target")
    texts_df = documents.select(F.col("doc_id").cast("long"), "text", target_flag)
    total_bytes = (
        texts_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    num_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    stats = _compute_corpus_stats(texts_df, num_blocks)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return pa.table(
            _count(block, block["block"][0].as_py(), len(weights), num_blocks)
        )

    def score_documents(block: pa.Table, shard_totals: pa.Table) -> pa.Table:
        totals = np.concatenate(
            decompress_records(shard_totals.sort_by("shard")["records"], _TOTALS)
        )
        return pa.table(_score_block(block, totals, stats, weights))

    blocks = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    ).groupBy("block")
    totals_df = map_groups(
        blocks.applyInArrow(count_ngrams, _MESSAGES),
        ["shard"],
        _aggregate_shard_counts,
        _MESSAGES,
    )
    scored_df = blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        score_documents, _SCORES
    )
    return scored_df.withColumn(
        "score", F.col("target_bits") - F.col("background_bits")
    )


def _compute_corpus_stats(texts_df: DataFrame, shards: int) -> _CorpusStats:
    def aggregate_shard(shard: pa.RecordBatch) -> Columns:
        records = np.concatenate(decompress_records(shard["records"], _COUNTED))
        totals = {name: [records[name].sum(dtype=np.int64)] for name in _TOTALS.names}
        return {
            "vocabulary": [1 + np.count_nonzero(np.diff(np.sort(records["key"])))],
            **totals,
        }

    counts_df = map_text_batches(
        texts_df, partial(_count, block=0, order=1, shards=shards), _MESSAGES
    )
    totals_df = map_groups(
        counts_df,
        ["shard"],
        aggregate_shard,
        "vocabulary long, target long, background long",
    )
    return _CorpusStats(
        *(
            total or 0
            for total in totals_df.agg(*map(F.sum, _CorpusStats._fields)).first()
        )
    )


def _hash_ngrams(
    rows: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes indexed by order and end position, the document offsets and the ``in_target`` mask.

    The EOS token has hash 0 and also serves as the context of each document's first token.
    """
    texts, in_target = (
        pa.chunked_array(pa.table(rows)[name]).combine_chunks()
        for name in ("text", "in_target")
    )
    tokens = split_words(pc.ascii_lower(texts), _SEPARATORS)
    offsets = lengths_to_offsets(np.diff(tokens.offsets) + 1)
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = np.insert(tokens.hashes()[tokens.codes], tokens.offsets[1:], 0)
    for order_idx in range(order - 1):
        context = np.roll(keys[order_idx], 1)
        context[offsets[:-1]] = 0
        keys[order_idx + 1] = mix64(context + np.uint64(order_idx)) + keys[0]
    return keys, offsets, in_target.to_numpy(zero_copy_only=False)


def _count(
    rows: pa.Table | pa.RecordBatch, block: int, order: int, shards: int
) -> Columns:
    """Count a block's n-grams and partition the counts into shards, sorted by hash."""
    keys, offsets, in_target = _hash_ngrams(rows, order)
    unique_keys, counts = np.unique(keys, return_counts=True)
    target_keys, target_counts = np.unique(
        keys[:, np.repeat(in_target, np.diff(offsets))], return_counts=True
    )
    records = np.zeros(len(unique_keys), _COUNTED)
    records["key"], records["background"] = unique_keys, counts
    records["target"][np.searchsorted(unique_keys, target_keys)] = target_counts
    shard_ids, payloads = split_into_shards(records, unique_keys, shards)
    return {"block": [block] * len(payloads), "shard": shard_ids, "records": payloads}


def _aggregate_shard_counts(shard: pa.RecordBatch) -> Columns:
    """Replace each block's counts with the corpus totals, preserving record order."""
    block_counts = decompress_records(shard["records"], _COUNTED)
    records = np.concatenate(block_counts)
    _, ngram_ids = np.unique(records["key"], return_inverse=True)
    totals = np.empty(len(records), _TOTALS)
    for name in _TOTALS.names:
        totals[name] = np.bincount(ngram_ids, records[name])[ngram_ids]
    block_totals = np.split(
        totals, lengths_to_offsets([len(counts) for counts in block_counts])[1:-1]
    )
    return {
        "block": shard["block"],
        "shard": shard["shard"],
        "records": [compress_records(part) for part in block_totals],
    }


def _score_block(
    block: pa.Table, totals: np.ndarray, stats: _CorpusStats, weights: Sequence[float]
) -> Columns:
    keys, offsets, in_target = _hash_ngrams(block, len(weights))
    lengths = np.diff(offsets)
    doc_idx = offsets_to_segment_ids(offsets)
    ngram_ids_by_order = np.unique(keys.ravel(), return_inverse=True)[1].reshape(
        keys.shape
    )
    in_doc_counts_by_order = np.empty(keys.shape, np.int32)
    for in_doc_counts, ngram_ids in zip(in_doc_counts_by_order, ngram_ids_by_order):
        _, inverse, counts = np.unique(
            doc_idx * len(totals) + ngram_ids, return_inverse=True, return_counts=True
        )
        in_doc_counts[:] = counts[inverse]

    def compute_cross_entropy(
        model: str, total_tokens: int, in_training_set: np.ndarray
    ) -> np.ndarray:
        probability = np.full(len(doc_idx), 1 / stats.vocabulary)
        context_counts = (total_tokens - lengths * in_training_set)[doc_idx]
        eos_counts = None
        for weight, ngram_ids, in_doc_counts in zip(
            weights, ngram_ids_by_order, in_doc_counts_by_order
        ):
            ngram_counts = (
                totals[model][ngram_ids] - in_doc_counts * in_training_set[doc_idx]
            )
            probability += (
                weight
                * (context_counts > 0)
                * (ngram_counts / np.maximum(context_counts, 1) - probability)
            )
            eos_counts = (
                ngram_counts[offsets[1:] - 1] if eos_counts is None else eos_counts
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[offsets[:-1]] = eos_counts
        return -np.add.reduceat(np.log2(probability), offsets[:-1]) / lengths

    return {
        "doc_id": block["doc_id"],
        "in_target": in_target,
        "n_tokens": lengths,
        "target_bits": compute_cross_entropy("target", stats.target, in_target),
        "background_bits": compute_cross_entropy(
            "background", stats.background, np.ones_like(in_target)
        ),
    }
