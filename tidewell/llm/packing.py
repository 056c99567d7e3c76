"""Pack tokenized documents into training sequences using best-fit vector bin packing.

Each sequence has three limits: tokens, documents, and attention cost (the sum of its chunks' squared lengths). Chunks
are packed in descending order of length. Among the sequences where a chunk fits within all three limits, it is assigned
to the one that leaves the smallest weighted norm of residual capacity, as in Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011). Chunks are hash-partitioned into shards of bounded size that are packed independently. The overhead
is less than one extra sequence per shard of several thousand.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from tidewell.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tidewell.llm.frames import Columns, map_groups, map_text_batches
from tidewell.session import materialize, register_modules_by_value

register_modules_by_value(__name__)

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")
# Size limits for the broadcast tokenizer definition and for each worker's cache of tokenized words.
MAX_TOKENIZER_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 64 << 20

_WORDS_PER_CALL = 1000
_MARKS = "[!-/:;?]"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_MARKS}*$"
_PROBE = "One  two's\tThree,\r\n FOUR!? five' 45 \v(six)\f Été.\n"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of one sequence. ``attention`` defaults to the cost of a single full-length chunk.

    ``weights`` apply to the unused fractions of the token, document and attention limits; the residual norm is their
    weighted sum.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)

    def __post_init__(self) -> None:
        if self.limits().min() < 1:
            raise ValueError("Every capacity must be at least 1")

    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``max_tokens`` tokens.

    Returns ``doc_id, piece, start, length, ids``. A null or empty text yields only the EOS token. Every row is
    processed, including those with duplicate or null ids. The tokenizer file is only needed on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to broadcast")
    # Workers reuse broadcast values across tasks, so the tokenizer and word cache stored here are reused too.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        token_ids, offsets = state["encoder"].encode(batch["text"])
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_tokens)
        row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * max_tokens, max_tokens
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": chunk_lengths,
            "ids": to_binary_array(
                np.insert(token_ids, offsets[1:], eos_id),
                lengths_to_offsets(chunk_lengths),
            ),
        }

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``, preserving any other columns.

    Existing ``sequence_id`` and ``offset`` columns are overwritten. Offsets start at 0 and leave no gaps. A chunk that
    exceeds a limit by itself gets its own sequence. Ties in length are broken by id and ties in fit go to the earliest
    sequence, so the result does not depend on partitioning.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_shards = pieces.count() // shard_pieces + 1

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        ordered = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = pack_best_fit(ordered["length"].to_numpy(), capacity)
        assignments = {
            "sequence_id": sequence_ids * num_shards + shard["sequence_id"][0].as_py(),
            "offset": offsets,
        }
        return dict(zip(ordered.column_names, ordered.columns)) | assignments

    # sequence_id holds the shard number until the chunk is packed.
    sharded = pieces.withColumn(
        "sequence_id",
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards)),
    )
    return map_groups(
        sharded,
        ["sequence_id"],
        pack_shard,
        StructType([*sharded.schema]).add("offset", LongType()),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, doc_ids, offsets, ids`` rows. Requires the ``ids`` column."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks by best fit in the given order, and return each chunk's sequence id and offset."""
    limits = capacity.limits()
    scaled_weights = np.array(capacity.weights) / limits
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2]
    )
    residual = np.tile(limits[:, None], len(lengths))
    norms = np.zeros(len(lengths))
    sequence_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_open = 0
    for i, demand in enumerate(demands):
        feasible = np.flatnonzero(residual[0, :num_open] >= demand[0])
        feasible = feasible[
            (residual[1, feasible] >= demand[1]) & (residual[2, feasible] >= demand[2])
        ]
        # Adding the chunk reduces any sequence's norm by the same amount, so comparing the current norms is enough.
        best = feasible[norms[feasible].argmin()] if len(feasible) else num_open
        sequence_ids[i], offsets[i], num_open = (
            best,
            limits[0] - residual[0, best],
            max(num_open, best + 1),
        )
        residual[:, best] -= demand
        norms[best] = scaled_weights @ residual[:, best]
    return sequence_ids, offsets


class _Encoder:
    """Tokenizer wrapper that caches token ids per distinct word.

    Caching is enabled only if per-word and full-text tokenization agree on a set of probe texts. This holds for
    tokenizers that discard whitespace, ignore case and split trailing punctuation from letters.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = self.word_ids = pa.array([], pa.binary())
        added_tokens = " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array([_PROBE, added_tokens, added_tokens.upper()])
        self.by_word = self._word_by_word(probe_texts) == self._whole(probe_texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of the text boundaries."""
        buffer, offsets = to_byte_buffer(
            self._word_by_word(texts) if self.by_word else self._whole(texts)
        )
        return buffer.view(TOKEN), offsets // TOKEN.itemsize

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        raw_words = words.vocabulary.view(pa.string())
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(raw_words), f"{_MARKS}+$", r" \0"
        )
        parts = split_words(
            pc.if_else(
                pc.match_substring_regex(raw_words, _PLAIN_WORD), normalized, raw_words
            )
        )
        return _concat_word_values(
            words, _concat_word_values(parts, self._look_up(parts.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > MAX_REMEMBERED_BYTES:
            self.words = self.word_ids = pa.array([], pa.binary())
        input_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_ascii_lower = np.asarray(
            pc.match_substring_regex(words.take(misses), "^[a-z]+$")
        )
        for indices, tokenize in (
            (misses[is_ascii_lower], self._each_bare),
            (misses[~is_ascii_lower], self._each),
        ):
            cache_indices[indices], new_words = len(self.words) + np.arange(
                len(indices)
            ), words.take(indices)
            batches = (
                new_words[start : start + _WORDS_PER_CALL]
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            )
            self.word_ids = pa.concat_arrays([self.word_ids, *map(tokenize, batches)])
            self.words = pa.concat_arrays([self.words, new_words])
        return self.word_ids.take(cache_indices)

    def _each_bare(self, words: pa.Array) -> pa.Array:
        """Tokenize lowercase ASCII words directly, skipping normalization and splitting, which dominate the cost."""
        tokens_per_word = list(
            map(
                self.tokenizer.model.tokenize,
                words.view(pa.string()).to_numpy(zero_copy_only=False),
            )
        )
        token_ids = np.array(
            [token.id for word_tokens in tokens_per_word for token in word_tokens],
            TOKEN,
        )
        return to_binary_array(
            token_ids, lengths_to_offsets(list(map(len, tokens_per_word)))
        )

    def _each(self, words: pa.Array) -> pa.Array:
        decoded_words = (
            b" ".join(words.to_numpy(zero_copy_only=False))
            .decode(errors="replace")
            .split(" ")
        )
        encoding = self.tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def _concat_word_values(words: TokenizedTexts, word_values: pa.Array) -> pa.Array:
    """Concatenate the binary values of the words in each text."""
    buffer, offsets = to_byte_buffer(word_values.take(words.codes))
    return to_binary_array(buffer, offsets[words.offsets])
