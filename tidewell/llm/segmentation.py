"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

BPE keeps a priority queue of adjacent symbol pairs that form a vocabulary piece, and merges the best-ranked pair
(leftmost on ties) until none remain. Dropout (Provilkov et al., "BPE-Dropout", 2020) skips some candidates, so a word
can have many segmentations. Skips are determined by a hash of the seed, document, position and piece. There is no
random state: ids are deterministic across task retries, partitionings and runs, and vary with the seed.

Texts are not normalised, and out-of-vocabulary characters fall back to byte pieces, so decoding restores every text.
"""

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrays import mix64, lengths_to_offsets, concat_ranges, iter_slices
from tidewell.llm.frames import Columns, map_text_batches, make_sliced_udf
from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)

# Bytes of text encoded per slice, sized to keep the merge state arrays in the CPU cache.
ENCODE_BYTES = 192 << 10
# Segments up to this many characters are merged in one vectorized batch; longer ones each use their own heap.
SIDE_BY_SIDE_CHARACTERS = 48

_CODE_POINTS = 0x110000
_NO_RANK = 1 << 30
_ABSORBED = -1


@dataclass(frozen=True)
class BpeModel:
    """Lookup tables for a BPE model. A symbol is a piece id or, for an unknown character, ``size`` plus its code point.

    ``pairs`` holds the symbol pairs that merge into a piece, and ``neighbours`` the character pairs that are adjacent
    in any piece, both packed as ``left << 32 | right``. ``pieces`` and ``ranks`` end with a sentinel for missing pairs.
    """

    surfaces: pa.Array
    characters: dict[int, int]
    byte_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray

    @property
    def size(self) -> int:
        return len(self.surfaces)


def load_bpe_model(path: str) -> BpeModel:
    """Load a SentencePiece BPE model with byte fallback. Only the process that builds the query plan needs the file."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab_size = processor.get_piece_size()
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
    reserved_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    regular_ids = [
        piece
        for piece in range(vocab_size)
        if not any(check(piece) for check in reserved_checks)
    ]
    vocab = {
        processor.id_to_piece(piece).replace("\N{LOWER ONE EIGHTH BLOCK}", " "): piece
        for piece in regular_ids
    }

    def to_symbol(text: str) -> int | None:
        return vocab.get(text, vocab_size + ord(text) if len(text) == 1 else None)

    merges = {
        left << 32 | right: piece
        for text, piece in vocab.items()
        for split in range(1, len(text))
        if (left := to_symbol(text[:split])) is not None
        and (right := to_symbol(text[split:])) is not None
    }
    neighbours = {
        to_symbol(left) << 32 | to_symbol(right)
        for text in vocab
        for left, right in pairwise(text)
    }
    surfaces = {piece: text.encode() for text, piece in vocab.items()}
    surfaces |= {piece: bytes([value]) for value, piece in enumerate(byte_ids)}
    _, ranks = np.unique(
        [-processor.get_score(piece) for piece in merges.values()], return_inverse=True
    )
    return BpeModel(
        surfaces=pa.array(
            [surfaces.get(piece, b"") for piece in range(vocab_size)], pa.binary()
        ),
        characters={
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        },
        byte_ids=np.array(byte_ids),
        neighbours=pd.Index(sorted(neighbours), np.int64),
        pairs=pd.Index(list(merges), np.int64),
        pieces=np.array([*merges.values(), 0]),
        ranks=np.append(ranks, _NO_RANK),
    )


def encode(
    text: Column, key: Column, model: BpeModel, dropout: float = 0.1, seed: int = 0
) -> Column:
    """Encode the full text as token ids, skipping each candidate merge with probability ``dropout``.

    Rows with the same ``key`` and text get the same ids; null is a valid key. Without dropout the ids match
    SentencePiece, except that a literal U+2581 is preserved. Empty text gives an empty array and null text gives null.
    """
    return make_sliced_udf(_make_encoder(model, dropout), "array<int>")(
        text, _hash_with_seed(key, seed)
    )


def decode(ids: Column, model: BpeModel) -> Column:
    """Decode token ids to text, returning null for a null array.

    Control, null and out-of-vocabulary ids are ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return make_sliced_udf(
        partial(_decode_token_ids, surfaces=model.surfaces), "string", 1 << 20
    )(ids)


def encode_documents(
    documents: DataFrame, model: BpeModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return ``doc_id, ids, n_tokens, lossless`` per row; ``lossless`` is true if the ids decode back to the text.

    Dropout is keyed by ``doc_id``, so duplicate texts are segmented independently. Null text has null ids and 0 tokens.
    """
    encoder = _make_encoder(model, dropout)

    def encode_and_verify(batch: pa.RecordBatch) -> Columns:
        ids = encoder(batch["text"], batch["key"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": pc.fill_null(pc.list_value_length(ids), 0).cast(pa.int64()),
            "lossless": pc.fill_null(
                pc.equal(_decode_token_ids(ids, model.surfaces), batch["text"]), True
            ),
        }

    keyed = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        _hash_with_seed(F.col("doc_id"), seed).alias("key"),
    )
    return map_text_batches(
        keyed,
        encode_and_verify,
        "doc_id long, ids array<int>, n_tokens long, lossless boolean",
    )


def _hash_with_seed(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), key)


def _make_encoder(
    model: BpeModel, dropout: float
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode_slice(texts: pa.Array, keys: pa.Array) -> pa.Array:
        state = _BpeMergeState(model, texts, keys.to_numpy().view(np.uint64), dropout)
        state.work_off()
        ids, offsets = state.ids()
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32), mask=texts.is_null()
        )

    def encode_batch(texts: pa.Array, keys: pa.Array) -> pa.Array:
        chunks = [
            encode_slice(texts[rows], keys[rows])
            for rows in iter_slices(texts, ENCODE_BYTES)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    return encode_batch


def _decode_token_ids(lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    ids = pc.fill_null(lists.flatten(), -1).to_numpy()
    token_bytes = pc.fill_null(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))), b""
    )
    offsets = lengths_to_offsets(
        pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    ).astype(np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null()), b""
    ).to_pylist()
    return pa.array(
        [text and text.removeprefix(b" ").decode(errors="replace") for text in joined],
        pa.string(),
    )


class _BpeMergeState:
    """A doubly linked list of the symbols in a batch of texts, with the candidate merge starting at each symbol.

    Each text gets SentencePiece's leading space, and texts are separated by a boundary symbol that never merges.
    A candidate's priority is ``rank << 32 | position``; the lowest value is merged first.
    """

    def __init__(
        self, model: BpeModel, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> None:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        delimited = [
            " " + raw_text.decode(errors="replace") + "\0" if raw_text else "\0"
            for raw_text in raw_texts
        ]
        lengths = np.array([len(text) for text in delimited], np.int64)
        codes, uniques = pd.factorize(
            np.frombuffer("".join(["\0", *delimited]).encode("utf-32-le"), np.int32)
        )
        self.model = model
        self.skip_below = round(dropout * 2**32)
        self.border = model.size + _CODE_POINTS
        self.symbols = np.array(
            [
                model.characters.get(point, model.size + point)
                for point in uniques.tolist()
            ]
        )[codes]
        self.symbols[lengths_to_offsets(lengths)] = self.border
        self.salts = mix64(
            np.append(0, concat_ranges(keys.view(np.int64), lengths)).view(np.uint64)
        )
        positions = np.arange(len(codes))
        self.before = positions - 1
        self.after = positions + 1
        self.merged = np.zeros_like(positions)
        self.priority = np.full_like(positions, _NO_RANK << 32)
        self._propose(positions[:-1])

    def work_off(self) -> None:
        """Apply merges until no candidates remain. Segments split where no piece can span are merged independently."""
        can_span = (
            self.model.neighbours.get_indexer(
                self.symbols[:-1] << 32 | self.symbols[1:]
            )
            >= 0
        )
        starts = np.flatnonzero(~can_span) + 1
        starts, lengths = starts[:-1], np.diff(starts)
        is_long = lengths > SIDE_BY_SIDE_CHARACTERS
        self._merge_side_by_side(starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._merge_by_heap(start, length)

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        symbols = self.symbols[self.symbols != _ABSORBED]
        is_boundary = symbols == self.border
        is_unknown = (symbols >= self.model.size) & ~is_boundary
        code_points = symbols[is_unknown] - self.model.size
        counts = (~is_boundary).astype(np.int64)
        counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, counts)
        fallback_bytes = (
            code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids >= self.model.size] = self.model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, np.cumsum(counts)[is_boundary]

    def _merge_side_by_side(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge in vectorized steps, each applying the best candidate in every segment with ``width`` symbols left."""
        max_length = lengths.max(initial=0)
        positions = np.empty((max_length, 0), np.int64)
        for width in range(max_length, 1, -1):
            positions = np.hstack(
                [positions, starts[lengths == width] + np.arange(width)[:, None]]
            )
            best = self.priority.take(positions[:-1]).min(axis=0)
            active = np.flatnonzero(best < _NO_RANK << 32)
            positions = positions.take(active, axis=1)
            left = best.take(active) & 0xFFFFFFFF
            self._merge(left)
            self._propose(np.concatenate([self.before.take(left), left]))
            positions = np.where(positions[:-1] <= left, positions[:-1], positions[1:])

    def _merge_by_heap(self, start: int, length: int) -> None:
        heap = sorted(self.priority[start : start + length - 1].tolist())
        while heap and (best := heapq.heappop(heap)) < _NO_RANK << 32:
            left = best & 0xFFFFFFFF
            if self.symbols[left] != _ABSORBED and self.priority[left] == best:
                self._merge(left)
                changed = np.array([self.before[left], left])
                self._propose(changed)
                for priority in self.priority[changed].tolist():
                    heapq.heappush(heap, priority)

    def _merge(self, left: np.ndarray | int) -> None:
        right = self.after[left]
        successor = self.after[right]
        self.symbols[left], self.symbols[right] = self.merged[left], _ABSORBED
        self.after[left], self.before[successor] = successor, left

    def _propose(self, left: np.ndarray) -> None:
        """Update the candidate merges starting at these positions, applying hash-based dropout."""
        pair_idx = self.model.pairs.get_indexer(
            self.symbols.take(left) << 32 | self.symbols.take(self.after.take(left))
        )
        self.priority[left] = _NO_RANK << 32
        matched = np.flatnonzero(pair_idx >= 0)
        left = left.take(matched)
        pair_idx = pair_idx.take(matched)
        self.merged[left] = piece = self.model.pieces.take(pair_idx)
        skipped = (
            mix64(self.salts.take(left) + piece.view(np.uint64)) >> np.uint64(32)
            < self.skip_below
        )
        self.priority[left] = (
            np.where(skipped, _NO_RANK, self.model.ranks.take(pair_idx)) << 32 | left
        )
