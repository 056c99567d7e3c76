"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from passages in that language. A text is compressed with
every dictionary, and the language with the smallest output is predicted. The model consists only of the dictionaries,
so prediction takes a single pass over the texts with no shuffle.
"""

from collections.abc import Iterable, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.frames import count_by_label, stratified_sample, make_sliced_udf
from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)

UNDETERMINED = "und"
# Compress in independent blocks of this size. In a single stream, the text's own history would soon outweigh the dictionary.
BLOCK_BYTES = 4096
# If the best dictionary saves fewer bytes than this over the second best, recompress with the accurate parameters.
MIN_MARGIN_BYTES = 16
FAST_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 4,
    "hash_log": 16,
    "chain_log": 16,
}
ACCURATE_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 3,
    "hash_log": 17,
    "chain_log": 20,
    "search_log": 6,
}

_NON_LETTERS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, margin: double, rejected: boolean>"
)


def fit_language_dictionaries(
    examples: DataFrame,
    examples_per_language: int = 512,
    dictionary_bytes: int = 128 << 10,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` in the examples, ordered by descending language frequency.

    Samples about ``examples_per_language`` texts per language and takes one passage from each. Dictionaries are
    truncated to ``dictionary_bytes``. Rows with a null language or no letters are ignored.
    """
    valid_examples = examples.select("doc_id", "text", F.col("lang").alias("label"))
    valid_examples = valid_examples.filter(
        F.col("label").isNotNull() & _has_letter(F.col("text"))
    )
    label_counts = count_by_label(valid_examples)
    if not label_counts:
        return {}
    passage_lengths = [
        2 * dictionary_bytes // min(count, examples_per_language) + 1
        for count in label_counts.values()
    ]
    passage_length = F.map_from_arrays(
        F.lit(list(label_counts)), F.lit(passage_lengths)
    )[F.col("label")]
    passage = F.substr(
        "text",
        F.greatest(F.lit(1), ((F.length("text") - passage_length) / 2).cast("int")),
        passage_length,
    )
    passages = {language: [] for language in label_counts}
    for row in stratified_sample(
        valid_examples.withColumn("text", passage), label_counts, examples_per_language
    ).collect():
        passages[row.label].append(
            b" ".join(dict.fromkeys(_normalize_text(row.text.encode()).split()))
        )
    return {
        language: _normalize_text(b" ".join(dict.fromkeys(texts)))[:dictionary_bytes]
        for language, texts in passages.items()
    }


def predict_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> Column:
    """Predict the language of a whole text as a struct ``lang_pred, score, margin, rejected``.

    Case, digits and ASCII punctuation are ignored. ``margin`` is the fraction of bytes the best dictionary saves over
    the second best. The prediction is ``rejected`` when the margin is below ``min_margin``, but ``lang_pred`` still
    holds the top language. ``score`` is that language's normalized probability, assuming each extra compressed byte
    halves a language's likelihood. Ties resolve to the earlier dictionary and are rejected.

    If the text is null or has no letters, or ``dictionaries`` is empty, the result is ``und``, scores 0 and is rejected.
    """
    labels = np.array([*dictionaries, UNDETERMINED], object)
    # Precomputed dictionaries cannot be serialized to executors, so each task builds them lazily on its first batch.
    compressor_cache = []

    def predict_batch(texts: pa.Array) -> pa.Array:
        if not compressor_cache:
            compressor_cache.append(
                _build_compressors(dictionaries.values(), FAST_ZSTD_PARAMS)
            )
            compressor_cache.append(
                _build_compressors(
                    map(_widen_bytes, dictionaries.values()), ACCURATE_ZSTD_PARAMS
                )
            )
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        margins = np.zeros(len(texts))
        for i, content in enumerate(texts.cast(pa.large_binary()).to_pylist()):
            if content is not None and dictionaries:
                best_idx[i], scores[i], margins[i] = _select_best_dictionary(
                    _normalize_text(content), *compressor_cache
                )
        fields = [
            pa.array(labels[best_idx], pa.string()),
            scores,
            margins,
            (best_idx < 0) | (margins < min_margin),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "margin", "rejected"]
        )

    return make_sliced_udf(predict_batch, _PREDICTION_SCHEMA)(
        F.when(_has_letter(text), text)
    )


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row, including rows with duplicate or null ids."""
    prediction = predict_language(F.col("text"), dictionaries, min_margin)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_text(content: bytes) -> bytes:
    """Lowercase the text and join its words with single spaces, adding a leading and a trailing space."""
    words = (
        content.decode(errors="replace")
        .lower()
        .encode()
        .translate(_NON_LETTERS_TO_SPACE)
        .split()
    )
    return b" " + b" ".join(words) + b" "


def _widen_bytes(content: bytes) -> bytes:
    """Expand each byte to two, so that two-letter matches save space and even a single word is not stored uncompressed."""
    return (
        np.frombuffer(content, np.uint8).astype("<u2") * np.uint16(0x9E37)
    ).tobytes()


def _build_compressors(
    dictionaries: Iterable[bytes], zstd_params: Mapping[str, int]
) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for content in dictionaries:
        window_log = (len(content) + BLOCK_BYTES).bit_length()
        params = zstandard.ZstdCompressionParameters(
            window_log=window_log, target_length=32, **zstd_params
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors


def _compute_compressed_sizes(
    content: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[float]:
    """Return the compressed size in bytes for each compressor, excluding the padding bits in each frame's last byte."""
    blocks = [
        content[start : start + BLOCK_BYTES]
        for start in range(0, len(content), BLOCK_BYTES)
    ]
    frames_per_compressor = (
        map(compressor.compress, blocks) for compressor in compressors
    )
    return [
        sum(len(frame) - 1 + frame[-1].bit_length() / 8 for frame in frames)
        for frames in frames_per_compressor
    ]


def _select_best_dictionary(
    content: bytes, fast_compressors: list, accurate_compressors: list
) -> tuple[int, float, float]:
    """Return the index, score and margin of the dictionary that compresses the content best."""
    sizes = _compute_compressed_sizes(content, fast_compressors)
    if sum(size < min(sizes) + MIN_MARGIN_BYTES for size in sizes) > 1:
        deduplicated = _normalize_text(
            b" ".join(word for word, _ in groupby(content.split()))
        )
        sizes = _compute_compressed_sizes(
            _widen_bytes(deduplicated), accurate_compressors
        )
    best_size, second_best_size = sorted([*sizes, float("inf")])[:2]
    return (
        sizes.index(best_size),
        1 / sum(0.5 ** (size - best_size) for size in sizes),
        1 - best_size / second_best_size,
    )
