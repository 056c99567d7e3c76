"""Test estimates and fitted models against brute-force references, synthetic data and held-out data."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, assert_rows_equal, rows, fetch_sql_rows, table
from tidewell.analytics import factors, lake
from tidewell.analytics.clusters import cluster_symbols
from tidewell.analytics.forecasts import backtest
from tidewell.analytics.markets import correlate_with_benchmark
from tidewell.analytics.outliers import clip_outliers
from tidewell.analytics.renames import group_renamed_series
from tidewell.operators.components import connected_components
from tidewell.queries.common_sql import DAILY_BARS, POINTS
from tidewell.session import literal_table
from tidewell.sources.economic import current_points, latest_monthly_values
from tidewell.sources.prices import daily_bars
from tidewell.sources.tables import read_table

POINT_SCHEMA = "series_id string, date date, value double"
CLOSE_SCHEMA = "symbol string, date date, close double"
FIRST_TESTED = date(2024, 7, 1)
LAST_TESTED = date(2025, 6, 1)


def month(offset):
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def make_monthly_points(name, values, start_offset=0):
    return [
        (name, month(offset), float(value))
        for offset, value in enumerate(values, start_offset)
    ]


def make_snapshot_df(spark, records):
    snapshot_rows = [
        (
            symbol,
            "fred",
            "value",
            day,
            value,
            None,
            None,
            None,
            None,
            datetime(2025, 5, 1),
        )
        for symbol, day, value in records
    ]
    return table(spark, "snapshot_rows", snapshot_rows)


def test_symbol_estimates_are_within_five_percent(spark):
    sizes = [1, 2, 40, 700, 30_000]
    records = [
        (f"S{n}" if n else "", month(offset), 1.0)
        for offset, size in enumerate(sizes)
        for n in range(size)
    ] * 2
    invalid_rows = [("X", None, 1.0), ("X", month(0), NAN), ("X", month(9), None)]
    estimates = sorted(
        rows(
            lake.estimate_monthly_symbols(
                make_snapshot_df(spark, records + invalid_rows)
            )
        )
    )
    assert [row[1:3] for row in estimates] == [
        (month(offset), 2 * size) for offset, size in enumerate(sizes)
    ]
    assert [row[3] for row in estimates] == pytest.approx(sizes, rel=0.05)


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark):
    sizes = {"one": 1, "two": 2, "few": 37, "many": 60_000}
    records = [
        (symbol, None, float(rank))
        for symbol, size in sizes.items()
        for rank in range(1, size + 1)
    ]
    random.Random(1).shuffle(records)
    invalid_rows = [
        (symbol, None, value)
        for symbol in ("one", "blank")
        for value in (None, NAN, INF, -INF)
    ]
    estimates = rows(
        lake.estimate_quantiles(make_snapshot_df(spark, records + invalid_rows))
    )
    assert {row[1]: row[3] for row in estimates} == sizes
    for *_, size, p05, p50, p95 in estimates:
        for quantile, rank in zip((0.05, 0.5, 0.95), (p05, p50, p95)):
            assert rank.is_integer() and abs(rank - quantile * size) <= 0.01 * size + 1


def test_clipping_iterates_until_no_outliers_remain(spark):
    inliers = [i % 2 for i in range(60)]
    outliers = [100.0**power for power in range(30, 0, -1)]
    points = (
        make_monthly_points("slips", outliers + inliers)
        + make_monthly_points("flat", [0.1] * 40 + [5])
        + make_monthly_points("calm", inliers)
        + make_monthly_points("lone", [1])
    )
    expected = [
        (*point, pass_no)
        for pass_no, point in enumerate(make_monthly_points("slips", outliers), 1)
    ] + [("flat", month(40), 5.0, 1)]
    assert_rows_equal(
        clip_outliers(literal_table(spark, points, POINT_SCHEMA)), expected
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = (
        [(n, n + 1) for n in range(40)]
        + list(zip(shuffled, shuffled[1:]))
        + [(999, n) for n in range(900, 990)]
    )
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] + [(500, 500), (1, 0)]
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for _ in labels:
        for left, right in edges:
            if left != right:
                labels[left] = labels[right] = min(labels[left], labels[right])
    assert_rows_equal(
        connected_components(literal_table(spark, edges, "a int, b int")),
        labels.items(),
    )


def test_renamed_series_are_grouped_transitively_by_exact_overlap(spark):
    history = [i * 1.5 for i in range(-5, 75)]
    points = (
        make_monthly_points("C", history[:20])
        + make_monthly_points("A", history[8:40], 8)
        + make_monthly_points("B", history[28:60], 28)
    )
    points += make_monthly_points(
        "eleven shared", history[49:], 49
    ) + make_monthly_points("other dates", history[:20], 1)
    points += make_monthly_points("flat 1", [0, 1, 2, 3, 4] * 4) + make_monthly_points(
        "flat 2", [0, 1, 2, 3, 4] * 4
    )
    points += make_monthly_points(
        "zero", [0.0, *range(200, 211)]
    ) + make_monthly_points("minus zero", [-0.0, *range(200, 211)])
    expected = [(name, "A", 3) for name in "ABC"] + [
        (name, "minus zero", 2) for name in ("zero", "minus zero")
    ]
    assert_rows_equal(
        group_renamed_series(literal_table(spark, points, POINT_SCHEMA)), expected
    )


def test_constant_returns_have_null_correlation(spark):
    index_closes = [100 + i % 3 for i in range(30)]
    closes = (
        make_monthly_points("INDEX", index_closes)
        + make_monthly_points("TWIN", index_closes)
        + make_monthly_points("FLAT", [5] * 30)
        + make_monthly_points("SHORT", index_closes[:20])
    )
    bars_df = literal_table(spark, closes, CLOSE_SCHEMA)
    assert_rows_equal(
        correlate_with_benchmark(bars_df, "INDEX"),
        [("TWIN", 29, 1.0, 1.0), ("FLAT", 29, None, 0.0)],
    )
    assert_rows_equal(
        correlate_with_benchmark(bars_df, "FLAT"),
        [("TWIN", 29, None, None), ("INDEX", 29, None, None)],
    )


def test_forecasts_outperform_naive_baseline(spark, sample_folder):
    points_df = current_points(read_table(spark, sample_folder, "econ_observations"))
    forecasts_df = backtest(points_df, FIRST_TESTED, LAST_TESTED)
    reference_sql = f"""
        with {POINTS}, firsts as (from points where day(date) = 1)
        select p.*, arg_max(earlier.value, earlier.date) from firsts p join firsts earlier using (series_id)
        where p.date between date '{FIRST_TESTED}' and date '{LAST_TESTED}'
          and date_diff('month', earlier.date, p.date) between 1 and 13
        group by all having count(*) = 13
    """
    assert_rows_equal(
        forecasts_df.drop("forecast"), fetch_sql_rows(sample_folder, reference_sql)
    )
    beats_baseline = [
        abs(forecast - actual) < abs(previous - actual)
        for *_, actual, previous, forecast in rows(forecasts_df)
        if actual != previous
    ]
    assert np.mean(beats_baseline) > 0.6


def test_forecasts_have_no_lookahead_bias(spark):
    rng = np.random.default_rng(1)
    records = [
        point
        for name in "ABCD"
        for point in make_monthly_points(name, rng.normal(size=126).cumsum().cumsum())
    ]
    records += make_monthly_points("flat", [3] * 126) + make_monthly_points(
        "huge", [1.7e308, -1.7e308] * 63
    )
    points_df = literal_table(spark, records, POINT_SCHEMA)
    cutoff = date(2024, 10, 1)
    altered_df = points_df.withColumn(
        "value", F.when(points_df.date >= cutoff, 42.0).otherwise(points_df.value)
    )
    before_df, after_df = (
        backtest(input_df, FIRST_TESTED, LAST_TESTED)
        .filter(F.col("date") <= cutoff)
        .select("series_id", "date", "forecast")
        for input_df in (points_df, altered_df)
    )
    assert sorted(rows(before_df)) == sorted(rows(after_df))
    assert np.isfinite([row[2] for row in rows(before_df)]).sum() == 6 * 4


def assert_good_clusters(clustered_rows):
    features = np.array([row[1:3] for row in clustered_rows])
    labels = np.array([row[3] for row in clustered_rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.5 * (scaled**2).sum()


def test_sample_symbols_form_five_compact_clusters(spark, sample_folder):
    clustered_df = cluster_symbols(
        daily_bars(read_table(spark, sample_folder, "price_bars"))
    )
    features_sql = f"""
        with {DAILY_BARS}
        select symbol, avg(change), stddev_samp(change)
        from (select symbol, ln(close / lag(close) over (partition by symbol order by date)) as change from bars)
        group by symbol having count(change) >= 20
    """
    assert_rows_equal(
        clustered_df.drop("cluster_no"), fetch_sql_rows(sample_folder, features_sql)
    )
    assert_good_clusters(rows(clustered_df))


def test_clustering_handles_identical_series_and_outliers(spark):
    rng = np.random.default_rng(1)
    volatilities = {f"calm {n}": 0.001 for n in range(25)} | {
        "wild": 3.0,
        "wilder": 9.0,
    }
    closes = [
        bar
        for name, sigma in volatilities.items()
        for bar in make_monthly_points(name, np.exp(rng.normal(0, sigma, 25)))
    ]
    identical_closes = [
        bar for n in range(15) for bar in make_monthly_points(f"twin {n}", [7] * 25)
    ]
    assert_good_clusters(
        rows(
            cluster_symbols(
                literal_table(spark, closes + identical_closes, CLOSE_SCHEMA)
            )
        )
    )
    assert_rows_equal(
        cluster_symbols(literal_table(spark, identical_closes, CLOSE_SCHEMA)),
        [(f"twin {n}", 0.0, 0.0, 0) for n in range(15)],
    )


def test_factors_predict_held_out_scores(spark):
    rng = np.random.default_rng(1)
    true_scores = rng.normal(size=(150, 2)) @ rng.normal(size=(2, 80))
    observed = true_scores + rng.normal(0, 0.3, true_scores.shape)
    coverage_mask = np.arange(80) >= rng.choice([0, 0, 30, 55], size=(150, 1))
    holdout_mask = coverage_mask & (rng.random(true_scores.shape) < 0.2)
    scores = [
        (str(row), 2015 * 12 + int(col), observed[row, col])
        for row, col in zip(*np.nonzero(coverage_mask & ~holdout_mask))
    ]
    model = factors.fit_factors(
        literal_table(spark, scores, "series_id string, month_no int, score double"),
        count=2,
    )

    factor_matrix = np.zeros((2, 80))
    loading_matrix = np.zeros((150, 2))
    for factor_no, month_start, value in rows(model.factors):
        factor_matrix[
            factor_no - 1, (month_start.year - 2015) * 12 + month_start.month - 1
        ] = value
    for series_id, _, factor_no, value in rows(model.loadings):
        loading_matrix[int(series_id), factor_no - 1] = value
    errors = (loading_matrix @ factor_matrix - true_scores)[holdout_mask]
    assert (errors**2).sum() < 0.03 * (true_scores[holdout_mask] ** 2).sum()
    assert factor_matrix @ factor_matrix.T / 80 == pytest.approx(np.eye(2), abs=1e-9)


def test_positively_correlated_series_have_same_loading_sign(spark):
    signal = 100 + np.random.default_rng(1).normal(size=48).cumsum()
    points = [
        point
        for n in range(1, 9)
        for point in make_monthly_points(f"with {n}", signal * n)
    ] + make_monthly_points("against", 200 - signal)
    points += (
        make_monthly_points("flat", [0] * 48)
        + make_monthly_points("short", [1, 2])
        + [("with 1", month(0) - timedelta(40), 100.0)]
    )
    observations_df = table(
        spark, "econ_observations", [(*point, datetime(2025, 6, 2)) for point in points]
    )
    model = factors.fit_factors(
        factors.monthly_scores(latest_monthly_values(observations_df)), count=1
    )
    assert_rows_equal(
        model.loadings.filter("explained_share is null"),
        [("flat", None, 1, None), ("short", None, 1, None)],
    )
    series_by_sign = defaultdict(set)
    for series_id, explained_share, _, loading in rows(model.loadings.dropna()):
        series_by_sign[loading > 0].add(series_id)
        assert explained_share > 0.9
    assert sorted(series_by_sign.values(), key=len) == [
        {"against"},
        {f"with {n}" for n in range(1, 9)},
    ]


def test_models_log_non_convergence_and_too_few_clusters(spark, caplog):
    scores_df = literal_table(
        spark, [("A", 24_000, 1.0)], "series_id string, month_no int, score double"
    )
    factors.fit_factors(scores_df, count=1, max_passes=1)
    closes = make_monthly_points("calm", [7] * 25) + make_monthly_points(
        "wild", [1, 2] * 13
    )
    cluster_symbols(literal_table(spark, closes, CLOSE_SCHEMA))
    assert (
        "not settled after 1 passes" in caplog.text
        and "Only 2 of 5 clusters" in caplog.text
    )
