"""Latent factor model for the monthly changes of all economic series.

A series' standardized monthly change is modelled as the dot product of its loadings and that month's factors. Most
series cover only some months, so the model is fitted to the observed changes only, using alternating least squares
(ALS) with a ridge penalty. In each iteration, every task solves for the loadings of the series in its partition and
accumulates normal equations per month. Only those sums are shuffled and collected, and their size depends on the number
of months, not on the number of series.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.dates import month_index
from tidewell.functions.numbers import nan_to_null
from tidewell.session import literal_table, materialize, register_modules_by_value

log = logging.getLogger(__name__)

MIN_CHANGES = 3
MAX_Z_SCORE = 4.0
RIDGE_PENALTY = 2.0
# The fit has converged when an iteration changes the explained variance ratio by less than this.
TOLERANCE = 0.001
MAX_ITERATIONS = 50


class FactorModel(NamedTuple):
    """A fitted model: the ``value`` of each ``factor_no`` per ``month_start`` (factors) and ``series_id`` (loadings).

    Factors are uncorrelated, have a mean square of one and are numbered from 1, strongest first. ``explained_share`` is
    the fraction of a series' variance explained by all factors together. For a series without scores, both
    ``explained_share`` and the loadings are null.
    """

    factors: DataFrame
    loadings: DataFrame

    def as_table(self) -> DataFrame:
        """Union the factors and loadings into one DataFrame, with ``kind`` set to ``factor`` or ``loading``."""
        combined_df = self.factors.withColumn("kind", F.lit("factor")).unionByName(
            self.loadings.withColumn("kind", F.lit("loading")), allowMissingColumns=True
        )
        return combined_df.select(
            "kind", "factor_no", "month_start", "series_id", "value", "explained_share"
        )


def monthly_scores(
    monthly_df: DataFrame,
    min_changes: int = MIN_CHANGES,
    max_score: float = MAX_Z_SCORE,
) -> DataFrame:
    """Return ``series_id, month_no, score``: the clipped z-score of each change since the previous month with data.

    Changes are relative to the magnitude of the values, so early and late periods of a growing series have equal
    weight. The score is null in a series' first month, and throughout a series with fewer than ``min_changes`` changes
    or whose changes have zero variance. Set ``max_score`` to infinity to disable clipping.
    """
    series_window = Window.partitionBy("series_id")
    value = F.col("value")
    prev_value = F.lag("value").over(series_window.orderBy("month_start"))
    change = F.col("change")
    relative_change = F.when(value == prev_value, 0.0).otherwise(
        (value - prev_value) / (F.abs(value) + F.abs(prev_value))
    )
    z_score = F.try_divide(
        change - F.avg(change).over(series_window),
        F.stddev_pop(change).over(series_window),
    )
    clipped_score = F.signum("score") * F.least(F.abs("score"), F.lit(max_score))
    return (
        monthly_df.withColumn("change", nan_to_null(relative_change))
        .withColumn(
            "score", F.when(F.count(change).over(series_window) >= min_changes, z_score)
        )
        .select(
            "series_id",
            month_index(F.col("month_start")).alias("month_no"),
            clipped_score.alias("score"),
        )
    )


def fit_factors(
    scores_df: DataFrame,
    count: int = 3,
    seed: int = 1,
    max_passes: int = MAX_ITERATIONS,
) -> FactorModel:
    """Fit ``count`` factors to :func:`monthly_scores`, warning if they do not converge in ``max_passes`` iterations."""
    register_modules_by_value(__name__)
    observation = F.when(F.isnotnull("score"), F.struct("month_no", "score"))
    history = F.sort_array(F.collect_list(observation)).alias("history")
    histories_df = materialize(
        scores_df.groupBy("series_id").agg(history), "monthly-scores"
    )
    months = np.sort(
        histories_df.selectExpr("explode(history.month_no)")
        .distinct()
        .toArrow()
        .column(0)
        .to_numpy()
    )

    factors = np.random.default_rng(seed).standard_normal((len(months), count))
    factors = _rotate_factors(
        _iterate_until_converged(histories_df, months, factors, max_passes)
        if len(months)
        else factors
    )
    scales = np.linalg.norm(factors, axis=0) / np.sqrt(max(len(months), 1))
    return FactorModel(
        _build_factors_df(
            scores_df, months, factors / np.where(scales > 0, scales, 1.0)
        ),
        _build_loadings_df(histories_df, months, factors, scales),
    )


class _BatchFit(NamedTuple):
    """The fit of a batch of series to fixed factors. The first three fields have one entry per observed change."""

    series: np.ndarray
    month: np.ndarray
    score: np.ndarray
    loadings: np.ndarray
    variance: np.ndarray
    unexplained: np.ndarray


def _build_normal_equations(
    group_idx: np.ndarray, num_groups: int, predictors: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Build the augmented matrix ``[X'X | X'y]`` for each group."""
    terms = [*predictors.T, target]
    sums = [
        [np.bincount(group_idx, left * right, num_groups) for right in terms]
        for left in terms[:-1]
    ]
    return np.array(sums).transpose(2, 0, 1)


def _solve_ridge(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        equations[..., :-1] + RIDGE_PENALTY * np.eye(equations.shape[1]),
        equations[..., -1:],
    )[..., 0]


def _fit_loadings(
    batch: pa.RecordBatch, months: np.ndarray, factors: np.ndarray
) -> _BatchFit:
    series_idx = batch["history"].value_parent_indices().to_numpy()
    month_no, score = (
        field.to_numpy() for field in batch["history"].flatten().flatten()
    )
    month_idx = np.searchsorted(months, month_no)
    loadings = _solve_ridge(
        _build_normal_equations(series_idx, len(batch), factors[month_idx], score)
    )
    residual = score - (loadings[series_idx] * factors[month_idx]).sum(axis=1)
    total_ss, residual_ss = (
        np.bincount(series_idx, values**2, len(batch)) for values in (score, residual)
    )
    return _BatchFit(series_idx, month_idx, score, loadings, total_ss, residual_ss)


def _update_factors(
    histories_df: DataFrame, months: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one ALS iteration and return the updated factors and the explained variance ratio of the input factors."""
    num_factors = factors.shape[1]
    shape = (len(months), num_factors, num_factors + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + np.prod(shape))
        for batch in batches:
            fit = _fit_loadings(batch, months, factors)
            sums[:2] += fit.variance.sum(), fit.unexplained.sum()
            sums[2:] += _build_normal_equations(
                fit.month, len(months), fit.loadings[fit.series], fit.score
            ).ravel()
        yield pa.record_batch({"entry": np.arange(len(sums)), "amount": sums})

    totals_df = (
        histories_df.select("history")
        .mapInArrow(aggregate_partition, "entry bigint, amount double")
        .groupBy("entry")
        .sum("amount")
    )
    sums = totals_df.toArrow().sort_by("entry").column(1).to_numpy()
    return _solve_ridge(sums[2:].reshape(shape)), 1 - sums[1] / sums[0]


def _iterate_until_converged(
    histories_df: DataFrame, months: np.ndarray, factors: np.ndarray, max_passes: int
) -> np.ndarray:
    explained_ratio = -np.inf
    for _ in range(max_passes):
        prev_explained_ratio = explained_ratio
        factors, explained_ratio = _update_factors(histories_df, months, factors)
        if abs(explained_ratio - prev_explained_ratio) < TOLERANCE:
            return factors
    log.warning("The factors have not settled after %d passes; allow more", max_passes)
    return factors


def _rotate_factors(factors: np.ndarray) -> np.ndarray:
    """Rotate to equivalent uncorrelated factors, strongest first, each with its largest-magnitude value positive."""
    _, eigenvectors = np.linalg.eigh(factors.T @ factors)
    rotated = factors @ eigenvectors[:, ::-1]
    return rotated * np.where(
        rotated.max(axis=0, initial=0) >= -rotated.min(axis=0, initial=0), 1, -1
    )


def _build_factors_df(
    scores_df: DataFrame, months: np.ndarray, factors: np.ndarray
) -> DataFrame:
    rows = zip(months.tolist(), factors.tolist())
    return (
        literal_table(
            scores_df.sparkSession, rows, "month_no int, factors array<double>"
        )
        .selectExpr("month_no", "posexplode(factors) as (position, value)")
        .selectExpr(
            "position + 1 as factor_no",
            "make_date(month_no div 12, month_no % 12 + 1, 1) as month_start",
            "value",
        )
    )


def _build_loadings_df(
    histories_df: DataFrame, months: np.ndarray, factors: np.ndarray, scales: np.ndarray
) -> DataFrame:
    num_factors = len(scales)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _fit_loadings(batch, months, factors)
            series_idx, factor_idx = np.divmod(
                np.arange(len(batch) * num_factors, dtype=np.int32), num_factors
            )
            explained_share = 1 - fit.unexplained / np.where(
                fit.variance > 0, fit.variance, np.nan
            )
            yield pa.record_batch(
                {
                    "series_id": batch["series_id"].take(series_idx),
                    "explained_share": pa.array(
                        explained_share[series_idx], from_pandas=True
                    ),
                    "factor_no": factor_idx + 1,
                    "value": pa.array(
                        (fit.loadings * scales).ravel(),
                        mask=np.isnan(explained_share[series_idx]),
                    ),
                }
            )

    return histories_df.mapInArrow(
        compute_loadings,
        "series_id string, explained_share double, factor_no int, value double",
    )
