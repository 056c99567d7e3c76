"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression maps features of the full text to evidence, the log-likelihood ratio of good versus bad. Evidence
is aggregated per path and per host. Each host's rate of good documents is shrunk toward the corpus rate, and each
path's toward its host's, using beta priors whose strengths are estimated from the between-site variance. A document's
score is the posterior given its own evidence, with its path's rate as the prior. Sites with few documents therefore
have little influence and large sites have more, while strong evidence in the text outweighs either.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.arrays import (
    THIN_SLICE_BYTES,
    make_byte_mask,
    to_byte_buffer,
    offsets_to_segment_ids,
    sigmoid,
    split_words,
)
from tidewell.llm.frames import (
    broadcast_if_small,
    sample_labelled_documents,
    make_sliced_udf,
)
from tidewell.operators.joins import join_lookup
from tidewell.session import materialize, register_modules_by_value

register_modules_by_value(__name__)

# Added to the word count in the denominator of ratio features, since ratios are noisy for short texts.
SMOOTHING_WORD_COUNT = 10
# L2 penalty on the weights of the standardized features.
RIDGE_PENALTY = 0.3
# Bounds on the prior strength, in pseudo-documents, and the margin that keeps rates away from 0 and 1.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 10_000.0
MIN_RATE = 0.001

_UPPERCASE_MASK = make_byte_mask(string.ascii_uppercase.encode())
_DIGIT_MASK = make_byte_mask(string.digits.encode())
_SYMBOL_MASK = make_byte_mask(
    bytes(set(string.punctuation.encode()) - set(b".,;:'\"-()"))
)
_LETTER_MASK = make_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
_SENTENCE_END_MASK = make_byte_mask(b".?")


class QualityModel(NamedTuple):
    """Linear model whose log-likelihood ratio is ``extract_text_features(texts) @ weights + intercept``.

    ``good_share`` is the smoothed fraction of labels that are good.
    """

    weights: np.ndarray
    intercept: float
    good_share: float


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word ratios (uppercase, symbol-heavy, repeated, etc.) and log word count."""
    words = split_words(texts)
    buffer, offsets = to_byte_buffer(words.vocabulary)
    word_lengths = np.diff(offsets)
    word_counts = np.diff(words.offsets)

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask.take(buffer), offsets[:-1], dtype=np.int32)

    word_flags = (
        count_matching_bytes(_UPPERCASE_MASK) > np.maximum(word_lengths // 2, 1),
        count_matching_bytes(_SYMBOL_MASK) > 1,
        count_matching_bytes(_DIGIT_MASK) > 0,
        count_matching_bytes(_LETTER_MASK | _DIGIT_MASK) == 0,
        _SENTENCE_END_MASK[buffer[offsets[1:] - 1]],
        word_lengths <= 3,
        word_lengths > 20,
    )
    (text_ids, word_ids, term_freqs), segment_ids = (
        words.bags(),
        offsets_to_segment_ids(words.offsets),
    )
    totals = [
        np.bincount(text_ids, term_freqs * flag[word_ids], len(texts))
        for flag in word_flags
    ]
    is_consecutive_repeat = (words.codes[1:] == words.codes[:-1]) & (
        segment_ids[1:] == segment_ids[:-1]
    )
    totals.append(
        np.bincount(segment_ids[1:][is_consecutive_repeat], minlength=len(texts))
    )
    totals.append(np.bincount(text_ids, term_freqs - 1, len(texts)))
    totals.append(
        np.sqrt(np.bincount(text_ids, term_freqs * (term_freqs - 1.0), len(texts)))
    )
    return np.column_stack(
        [
            *(total / (word_counts + SMOOTHING_WORD_COUNT) for total in totals),
            np.log1p(word_counts),
        ]
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 5000
) -> QualityModel:
    """Train on about ``examples_per_class`` documents for each ``label``, 1 (good) and 0 (bad), ignoring other labels.

    Only the features are collected to the driver, not the texts. If either class has no examples, the model gives zero
    evidence for every text.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    sample, class_counts = sample_labelled_documents(
        documents, labels, examples_per_class
    )
    features_col = make_sliced_udf(featurize, "array<double>", THIN_SLICE_BYTES)("text")
    examples = sample.select(features_col.alias("statistics"), "label").toArrow()
    good_share = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    is_good = examples["label"].to_numpy()
    if len(set(is_good.tolist())) < 2:
        return QualityModel(
            np.zeros(extract_text_features(pa.array([""])).shape[1]), 0.0, good_share
        )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(is_good), -1)
    )
    weights, intercept = _fit_logistic_regression(features, is_good)
    return QualityModel(
        weights, intercept - math.log(is_good.mean() / (1 - is_good.mean())), good_share
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, text_hash, evidence, host_rate, path_rate, score, kept`` for every row, regardless of its id.

    The rates are leave-one-out posterior means for the row's host and path. ``score`` is the probability that the
    document is good, and the row is ``kept`` if it is at least ``threshold``. A null host or path is treated as an
    empty string. A null or blank text has null evidence, scores 0, is not kept and is excluded from the site rates.
    Duplicate rows are each counted. ``text_hash`` distinguishes rows that share an id.
    """

    def compute_evidence(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.array(
            (features * model.weights).sum(axis=1) + model.intercept,
            mask=features[:, -1] == 0,
        )

    site_keys = [
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    evidence = make_sliced_udf(compute_evidence, "double", THIN_SLICE_BYTES)("text")
    with_evidence = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        *site_keys,
        evidence.alias("evidence"),
    )
    with_evidence = materialize(with_evidence, "quality-evidence")
    prob_good = _compute_posterior(F.lit(model.good_share), F.col("evidence"))
    has_evidence = F.col("evidence").isNotNull().cast("int")

    paths = with_evidence.groupBy("host", "path").agg(
        F.sum(prob_good).alias("path_good"), F.sum(has_evidence).alias("path_count")
    )
    paths = materialize(paths.filter("path_count > 0"), "quality-paths")
    hosts = paths.groupBy("host").agg(
        F.sum("path_good").alias("host_good"), F.sum("path_count").alias("host_count")
    )
    hosts = materialize(hosts, "quality-hosts")
    sites = materialize(join_lookup(paths, hosts, ["host"], ["path"]), "quality-sites")

    good_count, doc_count = (
        total or 0
        for total in hosts.agg(F.sum("host_good"), F.sum("host_count")).first()
    )
    corpus_rate = F.lit(
        (good_count + WEAKEST_PRIOR * model.good_share) / (doc_count + WEAKEST_PRIOR)
    )
    host_strength = _estimate_prior_strength(hosts, "host", corpus_rate)
    path_strength = _estimate_prior_strength(
        sites, "path", _shrink_site_rate("host", corpus_rate, host_strength)
    )
    row_contribution = F.zeroifnull(prob_good), has_evidence
    host_rate = _shrink_site_rate("host", corpus_rate, host_strength, *row_contribution)
    path_rate = _shrink_site_rate("path", host_rate, path_strength, *row_contribution)
    with_rates = join_lookup(
        with_evidence, sites, ["host", "path"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "text_hash",
        "evidence",
        host_rate.alias("host_rate"),
        path_rate.alias("path_rate"),
    )
    scored = with_rates.withColumn(
        "score", F.zeroifnull(_compute_posterior(F.col("path_rate"), F.col("evidence")))
    )
    return scored.withColumn(
        "kept", F.col("evidence").isNotNull() & (F.col("score") >= threshold)
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as kept, preserving all columns."""
    rejected = (
        score_quality(documents, model, host, path, threshold)
        .filter("not kept")
        .select("doc_id", "text_hash")
    )
    rejected = broadcast_if_small(materialize(rejected, "low-quality"))
    same_id = documents["doc_id"].eqNullSafe(rejected["doc_id"])
    return documents.join(
        rejected,
        same_id & (F.xxhash64(documents["text"]) == rejected["text_hash"]),
        "left_anti",
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host and the top-level path directory of a URL."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with damped Newton steps, and return the weights and intercept."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.02
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    for _ in range(500):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - RIDGE_PENALTY * coefs
        )
        coefs += step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            return coefs[:-1] / scale, float(coefs[-1] - coefs[:-1] @ (mean / scale))
    raise RuntimeError("The quality classifier did not converge")


def _compute_posterior(prior: Column, evidence: Column) -> Column:
    """Return the posterior probability that a document is good, given a prior and a log-likelihood ratio."""
    return 0.5 + 0.5 * F.tanh((F.log(prior / (1 - prior)) + evidence) / 2)


def _shrink_site_rate(
    level: str,
    parent_rate: Column,
    strength: float,
    held_out_good: Column | int = 0,
    held_out_count: Column | int = 0,
) -> Column:
    """Return a site's posterior mean under a beta prior of ``strength`` pseudo-documents with mean ``parent_rate``."""
    good_count = F.zeroifnull(f"{level}_good") - held_out_good
    doc_count = F.zeroifnull(f"{level}_count") - held_out_count
    rate = (good_count + strength * parent_rate) / (doc_count + strength)
    return F.least(F.greatest(rate, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))


def _estimate_prior_strength(
    sites: DataFrame, level: str, parent_rate: Column
) -> float:
    """Estimate the prior strength by the method of moments; more overdispersion across sites gives a weaker prior."""
    good_count = F.col(f"{level}_good")
    doc_count = F.col(f"{level}_count")
    variance = parent_rate * (1 - parent_rate)
    excess_var, max_excess_var = sites.agg(
        F.sum((good_count - doc_count * parent_rate) ** 2 / doc_count - variance),
        F.sum((doc_count - 1) * variance),
    ).first()
    if not max_excess_var or excess_var <= 0:
        return STRONGEST_PRIOR
    return min(max(max_excess_var / excess_var - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
