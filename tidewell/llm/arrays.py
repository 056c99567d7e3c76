"""NumPy views of Arrow string arrays, and executor-side array utilities shared by several operators."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)

# Text is processed in slices of about this many bytes to bound the size of a task's temporary arrays.
SLICE_BYTES = 4 << 20
# Operations that store several 64-bit values per word need about 25x the text size in memory, so use smaller slices.
THIN_SLICE_BYTES = 1 << 20


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE_MASK = make_byte_mask(b" \t\n\v\f\r")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded UTF-8 tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def spellings(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token in the vocabulary."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.vocabulary),
        )

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse bag of words as text indices, token codes and counts, sorted by text index."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.offsets) * vocab_size + self.codes,
            return_counts=True,
        )
        return *np.divmod(pairs, vocab_size), counts


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``size`` bytes or list items each. Rows are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.fill_null(
        (pc.list_value_length if is_list else pc.binary_length)(values), 0
    ).to_numpy()
    starts = find_run_starts(lengths_to_offsets(lengths + 1)[:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_words(
    texts: pa.Array, separator_mask: np.ndarray = WHITESPACE_MASK
) -> TokenizedTexts:
    """Tokenize texts on runs of separator bytes, which must include the space. A null text has no tokens."""
    data, offsets = to_byte_buffer(pc.binary_replace_slice(texts, 0, 0, " "))
    is_token_byte = np.frombuffer(
        (data.tobytes() + b" ").translate((~separator_mask).tobytes()), bool
    )
    boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    tokens_and_separators = to_binary_array(data, np.append(boundaries, len(data)))
    encoded = tokens_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[::2], offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
