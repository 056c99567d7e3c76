"""A bag-of-subwords toxicity classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), with the character n-grams
of Bojanowski et al. (2017). A text is represented by the mean of its words' n-gram embeddings, which a linear softmax
layer maps to a probability. The embeddings and softmax layer are trained jointly. The model generalises to unseen
misspellings of an insult because they share most of their n-grams, and thus embeddings, with the known spelling.

Fitting reads a bounded sample. Scoring is a single pass over the full texts with no shuffle.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrays import (
    TokenizedTexts,
    make_byte_mask,
    offsets_to_segment_ids,
    sigmoid,
    split_words,
)
from tidewell.llm.frames import sample_labelled_documents, make_sliced_udf
from tidewell.session import register_modules_by_value

register_modules_by_value(__name__)

# Subwords are the character n-grams of "<word>" in this length range, hashed into 2 ** BUCKET_BITS buckets.
SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 21
DIMENSIONS = 8
EPOCHS = 120
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
# Only a few percent of a text's words determine its class, so means are scaled up to keep embeddings near unit size.
GAIN = 40.0
# Number of standard errors by which a subword's class log-ratio must differ from zero for its embedding to be trained.
CONFIDENCE = 2.0

_SEPARATORS = make_byte_mask((string.whitespace + string.punctuation).encode())


class SubwordModel(NamedTuple):
    """The subword ``buckets`` with non-zero embedding ``vectors``, and the softmax parameters for clean vs. toxic."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 2500,
    max_example_chars: int = 20_000,
) -> SubwordModel:
    """Train on documents whose ``doc_id`` has the ``label`` 1 (toxic) or 0; other and null labels are ignored.

    Samples about ``examples_per_class`` full texts per class, dropping any longer than ``max_example_chars``.
    Classes are weighted equally and examples are deduplicated. If either class has no examples, the model predicts
    the smoothed fraction of toxic examples for every text, or 0.5 if the sample is empty.
    """
    sample, _ = sample_labelled_documents(documents, labels, examples_per_class)
    sample = sample.select(F.coalesce("text", F.lit("")).alias("text"), "label")
    examples = sample.filter(F.length("text") <= max_example_chars).toArrow()
    examples = examples.group_by(["text", "label"]).aggregate([])
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy())


def toxicity_probability(text: Column, model: SubwordModel) -> Column:
    """Return the probability that the full text is toxic. Text that is null or has no words is scored on bias alone."""
    return make_sliced_udf(
        lambda texts: pa.array(predict_probabilities(texts, model)), "double"
    )(text)


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row, regardless of id; ``predicted`` is ``int(score >= threshold)``."""
    scored = documents.select(
        "doc_id", toxicity_probability(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def predict_probabilities(texts: pa.Array, model: SubwordModel) -> np.ndarray:
    """Predict toxicity probabilities. The model is linear, so each embedding is first reduced to a scalar logit."""
    logits = np.zeros(1 << BUCKET_BITS, np.float32)
    logits[model.buckets] = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    words = split_words(texts, _SEPARATORS)
    word_ids, buckets = _hash_subwords(words)
    text_ids = offsets_to_segment_ids(words.offsets)

    def sum_by_text(per_subword: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            text_ids,
            np.bincount(word_ids, per_subword, len(words.vocabulary))[words.codes],
            len(texts),
        )

    return sigmoid(
        GAIN * sum_by_text(logits.take(buckets)) / np.maximum(sum_by_text(None), 1)
        + model.bias[1]
        - model.bias[0]
    )


def train(texts: pa.Array, labels: np.ndarray) -> SubwordModel:
    """Minimise cross-entropy jointly over the embeddings, softmax weights and bias, using full-batch Adam.

    Most subwords are uninformative, but together they could overfit any sample. Each embedding's step size is therefore
    scaled by the strength of its subword's class association, and subwords with no association keep a zero embedding.
    """
    class_counts = np.bincount(labels, minlength=2)
    weights = np.random.default_rng(0).normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2))
    if not class_counts.all():
        return SubwordModel(
            np.empty(0, np.int64),
            np.empty((0, DIMENSIONS)),
            weights,
            np.log(class_counts + 1.0),
        )
    bags = _Bags.of(texts, labels)
    vectors = np.zeros((len(bags.buckets), DIMENSIONS))
    bias = np.zeros(2)
    parameters = (vectors, weights, bias)
    step_scales = (bags.leaning[:, None], 0.1, 1.0)
    means, variances = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    sample_weights = 0.5 / class_counts[labels]
    for epoch in range(1, EPOCHS + 1):
        weight_diff = weights[:, 1] - weights[:, 0]
        errors = sample_weights * (
            sigmoid(bags.average(vectors @ weight_diff) + bias[1] - bias[0]) - labels
        )
        subword_errors = bags.spread(errors)
        gradients = (
            np.outer(subword_errors, weight_diff)
            + WEIGHT_DECAY * vectors / bags.leaning[:, None] ** 2,
            np.outer(subword_errors @ vectors, [-1, 1]) + WEIGHT_DECAY * weights,
            errors.sum() * np.array([-1.0, 1.0]),
        )
        for param, gradient, mean, variance, scale in zip(
            parameters, gradients, means, variances, step_scales
        ):
            mean += 0.1 * (gradient - mean)
            variance += 0.01 * (gradient**2 - variance)
            direction = (
                mean
                / (1 - 0.9**epoch)
                / (np.sqrt(variance / (1 - 0.99**epoch)) + 1e-12)
            )
            param -= LEARNING_RATE * (1 - (epoch - 1) / EPOCHS) * scale * direction
    return SubwordModel(bags.buckets, vectors, weights, bias)


class _Bags(NamedTuple):
    """The sample as sparse COO matrices: text-by-word (``text, word, share``), word-by-subword (``holder, subword``)."""

    buckets: np.ndarray
    leaning: np.ndarray
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    holder: np.ndarray
    subword: np.ndarray
    texts: int
    words: int

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> "_Bags":
        words = split_words(texts, _SEPARATORS)
        vocab_size = len(words.vocabulary)
        (text, word, count), (parent_word, bucket) = words.bags(), _hash_subwords(words)
        subword_counts = np.bincount(
            text,
            count * np.bincount(parent_word, minlength=vocab_size)[word],
            len(texts),
        )
        clean, toxic = (
            np.bincount(
                bucket,
                np.bincount(word[labels[text] == label], minlength=vocab_size)[
                    parent_word
                ],
                1 << BUCKET_BITS,
            )
            for label in (0, 1)
        )
        log_ratio = np.log(
            (toxic + 0.5) / (toxic.sum() + 1) / ((clean + 0.5) / (clean.sum() + 1))
        )
        association = np.abs(log_ratio) - CONFIDENCE * np.sqrt(
            1 / (toxic + 0.5) + 1 / (clean + 0.5)
        )
        selected = (association > 0) & (clean + toxic > 1)
        parent_word, subword = (
            parent_word[selected[bucket]],
            (np.cumsum(selected) - 1)[bucket[selected[bucket]]],
        )
        has_features = np.bincount(parent_word, minlength=vocab_size)[word] > 0
        text, word, weight = (
            text[has_features],
            word[has_features],
            GAIN * (count / subword_counts[text])[has_features],
        )
        association = association[selected] / association[selected].max(initial=1e-9)
        return cls(
            np.flatnonzero(selected),
            association,
            text,
            word,
            weight,
            parent_word,
            subword,
            len(texts),
            vocab_size,
        )

    def average(self, per_subword: np.ndarray) -> np.ndarray:
        """Return the scaled mean of the per-subword values for each text."""
        per_word = np.bincount(self.holder, per_subword[self.subword], self.words)
        return np.bincount(self.text, self.share * per_word[self.word], self.texts)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors to the subwords. This is the transpose of :meth:`average`."""
        per_word = np.bincount(self.word, self.share * per_text[self.text], self.words)
        return np.bincount(self.subword, per_word[self.holder], len(self.buckets))


def _hash_subwords(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and hash bucket of every character n-gram in the lowercased vocabulary."""
    delimited = b"<" + b"><".join(words.spellings()) + b">"
    characters = np.frombuffer(
        delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = np.cumsum(characters == ord("<"), dtype=np.int32) - 1
    hashes = np.zeros(len(characters) + 1, np.uint64)
    parent_words = []
    buckets = []
    for length in range(1, LONGEST + 1):
        hashes = (hashes[:-1] + characters[length - 1 :]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if length >= SHORTEST:
            valid_starts = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            parent_words.append(word_ids.take(valid_starts))
            buckets.append(
                (hashes.take(valid_starts) >> np.uint64(64 - BUCKET_BITS)).astype(
                    np.int32
                )
            )
    return np.concatenate(parent_words), np.concatenate(buckets)
