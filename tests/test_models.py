"""Tests comparing fitted models and estimates with brute-force references on sample and edge-case tables."""

import itertools
import math
import random

import numpy as np
import pytest

from tests.brute_force import kruskal, load_valid_closes, build_return_matrix
from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_dir,
    collect_rows,
    run_sql,
)
from tickweave.metrics.indicators import exponential_moving_averages
from tickweave.metrics.risk import QUANTILES, approx_return_quantiles
from tickweave.models import regimes, robust, sql
from tickweave.models.clusters import cluster_pairs_by_behaviour, fit_centroids
from tickweave.models.factors import (
    market_factors,
    compute_factor_loadings,
    standardise_returns,
)
from tickweave.models.forecast import ERRORS_TABLE, MoveModel, forecast_volatility
from tickweave.models.garch import garch_volatility
from tickweave.models.networks import comovement_groups, correlation_spanning_forest
from tickweave.models.regimes import market_regime_days, market_regimes
from tickweave.models.robust import fit_huber, robust_beta
from tickweave.models.similarity import (
    approx_similar_pairs,
    correlate,
    hedge_candidates,
)
from tickweave.operators.tiles import Tile
from tickweave.prices.daily import daily_returns
from tickweave.prices.sql import DAILY_CTES
from tickweave.quality.candles import approx_distinct_candles
from tickweave.sources.inputs import read_history


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "sample" else awkward_dir


def make_history_from_returns(returns: dict[str, list[float]]) -> list[tuple]:
    closes = {
        pair: np.cumprod([1.0, *(1 + ret for ret in pair_returns)])
        for pair, pair_returns in returns.items()
    }
    return [
        (pair, timestamp_at(days=day), close)
        for pair, series in closes.items()
        for day, close in enumerate(series)
    ]


def reference_ema(values, span):
    return np.array(
        list(
            itertools.accumulate(
                values, lambda ema, value: ema + 2 / (span + 1) * (value - ema)
            )
        )
    )


def huber_loss(residuals):
    return sum(
        error * error / 2 if error <= 0.05 else 0.05 * (error - 0.025)
        for error in np.abs(residuals)
    )


def compute_irls_loss(market_returns, pair_returns):
    """Return the Huber loss after 300 iterations of iteratively reweighted least squares (IRLS)."""
    weights = np.ones(len(pair_returns))
    for _ in range(300):
        slope, intercept = np.polyfit(
            market_returns, pair_returns, 1, w=np.sqrt(weights)
        )
        residuals = pair_returns - intercept - slope * market_returns
        weights = 0.05 / np.maximum(np.abs(residuals), 0.05)
    return huber_loss(residuals)


def reference_garch(returns, alpha, beta):
    long_run_variance = sum(ret * ret for ret in returns) / len(returns)
    variance, log_likelihood = long_run_variance, 0.0
    for ret in returns:
        log_likelihood -= (math.log(variance) + ret * ret / variance) / 2
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * ret * ret + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_ema_matches_reference_recurrence(spark, folder):
    actual = (
        exponential_moving_averages(spark, folder).orderBy("id", "timestamp").toPandas()
    )
    candles = load_valid_closes(folder)
    assert actual["id"].tolist() == candles["id"].tolist()
    for _, pair_candles in candles.groupby("id"):
        fast_ema = reference_ema(pair_candles["close"], 12)
        slow_ema = reference_ema(pair_candles["close"], 26)
        expected = np.column_stack(
            [
                fast_ema,
                slow_ema,
                fast_ema / slow_ema,
                reference_ema(fast_ema / slow_ema, 9),
            ]
        )
        np.testing.assert_allclose(
            actual.iloc[pair_candles.index, 2:], expected, rtol=1e-10
        )
        assert actual.iloc[pair_candles.index[0], 2:].tolist() == expected[0].tolist()


def test_approx_quantiles_are_within_rank_error(spark, folder):
    candles = load_valid_closes(folder)
    candles["change"] = candles["close"] / candles.groupby("id")["close"].shift() - 1
    returns = candles.dropna()
    expected = {None: returns["change"], **dict(iter(returns.groupby("id")["change"]))}
    actual = approx_return_quantiles(spark, folder).collect()
    assert {row.id: row.return_count for row in actual} == {
        pair: len(values) for pair, values in expected.items()
    }
    for row, (name, quantile) in itertools.product(actual, QUANTILES.items()):
        sorted_returns = np.sort(expected[row.id])
        count = row.return_count
        min_rank, max_rank = np.clip(
            [
                math.floor((quantile - 0.002) * count),
                math.ceil((quantile + 0.002) * count) + 1,
            ],
            1,
            count,
        )
        assert sorted_returns[min_rank - 1] <= row[name] <= sorted_returns[max_rank - 1]


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    month_expr = "date_trunc('month', timezone('UTC', ingestion_timestamp))::DATE"
    rows = (
        run_sql(
            folder, f"SELECT id, timestamp, {month_expr} AS month FROM historical_data"
        )
        .to_pandas()
        .dropna()
    )
    actual = approx_distinct_candles(spark, folder).collect()
    assert {row.month: row.row_count for row in actual} == rows[
        "month"
    ].value_counts().to_dict()
    for row in actual:
        month_rows = rows[rows["month"] == row.month]
        cumulative_rows = rows[rows["month"] <= row.month]
        exact_counts = (
            len(month_rows.drop_duplicates()),
            month_rows["id"].nunique(),
            len(cumulative_rows.drop_duplicates(["id", "timestamp"])),
        )
        assert (row.candles, row.pairs, row.candles_to_date) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_correlation_ignores_level_shift_outside_overlapping_days():
    noise = np.random.default_rng(0).normal(size=(2, 40)) * 1e-6
    shifted_tail = np.full(60, 1e4)
    left = Tile(
        np.array(["shifted", "flat"]),
        np.array([[*noise[0], *shifted_tail], [*np.full(40, 0.1), *shifted_tail]]),
    )
    right = Tile(
        np.array(["short"]), np.array([[*noise.sum(axis=0), *np.full(60, np.nan)]])
    )
    days, pearson = correlate(left, right)
    assert days.tolist() == [[40], [40]]
    np.testing.assert_allclose(
        pearson.ravel(),
        [np.corrcoef(noise[0], noise.sum(axis=0))[0, 1], np.nan],
        rtol=1e-12,
    )


def test_small_tile_size_does_not_affect_results(spark, awkward_dir):
    assert_same_rows(
        hedge_candidates(spark, awkward_dir, tile_size=2),
        run_sql(awkward_dir, sql.HEDGE_CANDIDATES),
    )
    groups_df = comovement_groups(spark, awkward_dir, tile_size=2)
    assert_same_rows(groups_df, run_sql(awkward_dir, sql.COMOVEMENT_GROUPS))


def test_correlation_spanning_forest_matches_kruskal(spark, folder):
    query = f"""
        WITH {DAILY_CTES}, {sql.correlations()}
        SELECT *, round(correlation, 9) AS strength FROM correlations WHERE id_a < id_b AND strength >= 0.5
    """
    edges = run_sql(folder, query).to_pandas()
    actual = {
        (id_a, id_b): correlation
        for id_a, id_b, correlation in collect_rows(
            correlation_spanning_forest(spark, folder)
        )
    }
    assert list(actual) == kruskal(edges)[0]
    assert actual == pytest.approx(
        edges.set_index(["id_a", "id_b"])["correlation"][list(actual)].to_dict()
    )


def test_similar_pairs_match_exact_nearest_neighbours(spark, folder):
    returns = build_return_matrix(folder)
    vectors = returns.loc[
        :, (returns.count() >= 30) & (returns.abs().max() > 0)
    ].fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosine_similarities = vectors.T @ vectors
    actual = collect_rows(approx_similar_pairs(spark, folder))
    assert [row[:2] for row in actual] == list(
        itertools.product(cosine_similarities.index, range(1, 6))
    )
    for pair, rank, neighbour, similarity in actual:
        candidate_similarities = cosine_similarities[pair].drop(pair)
        assert similarity == pytest.approx(candidate_similarities[neighbour], abs=1e-12)
        assert similarity == pytest.approx(
            candidate_similarities.nlargest(rank).iloc[-1], abs=1e-12
        )


def test_robust_beta_minimises_huber_loss(spark, folder):
    returns = build_return_matrix(folder)
    aligned_returns = {
        pair: returns[["BTC-USD", pair]].dropna()
        for pair in returns.columns.drop("BTC-USD")
    }
    actual = robust_beta(spark, folder).collect()
    expected_days = {
        pair: len(overlap)
        for pair, overlap in aligned_returns.items()
        if len(overlap) >= 30 and overlap.nunique().min() > 1
    }
    assert {row.id: row.days for row in actual} == expected_days
    for row in actual:
        market_returns, pair_returns = aligned_returns[row.id].to_numpy().T
        assert row.loss == pytest.approx(
            huber_loss(pair_returns - row.alpha - row.beta * market_returns), rel=1e-10
        )
        assert row.loss <= compute_irls_loss(market_returns, pair_returns) * (1 + 1e-9)


@pytest.mark.parametrize("seed", range(20))
def test_huber_fit_handles_outliers_in_both_series(seed):
    rng = np.random.default_rng(seed)
    market_returns, noise = rng.standard_cauchy((2, 40)) * 10.0 ** rng.integers(
        -3, 3, (2, 1)
    )
    pair_returns = 1.5 * market_returns + noise
    market_returns[0] = 1e5
    assert fit_huber(market_returns, pair_returns)[2] <= compute_irls_loss(
        market_returns, pair_returns
    ) * (1 + 1e-9)


def test_garch_fit_is_no_worse_than_coarse_grid_search(spark, folder):
    returns = build_return_matrix(folder)
    actual = garch_volatility(spark, folder).collect()
    is_eligible = (returns.count() >= 60) & (returns.abs().max() > 0)
    assert {row.id: row.days for row in actual} == returns.count()[
        is_eligible
    ].to_dict()
    grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]
    for row in actual:
        series = returns[row.id].dropna().tolist()
        assert min(row.alpha, row.beta) >= 0
        assert row.alpha + row.beta <= 0.99
        assert (row.log_likelihood, row.next_volatility) == pytest.approx(
            reference_garch(series, row.alpha, row.beta), rel=1e-10
        )
        assert (
            row.log_likelihood
            >= max(reference_garch(series, *params)[0] for params in grid) - 1e-8
        )


def test_factors_match_singular_value_decomposition(spark, folder):
    returns = build_return_matrix(folder)
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    matrix = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    standardised_df = standardise_returns(daily_returns(read_history(spark, folder)))
    actual = compute_factor_loadings(standardised_df, 3).toPandas()
    loadings = actual.pivot(index="id", columns="factor", values="loading")
    explained_variance_ratios = actual.groupby("factor")["explained_share"].first()

    assert loadings.index.tolist() == returns.columns.tolist()
    assert (loadings.sum() >= 0).all()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        explained_variance_ratios,
        ((matrix @ loadings.to_numpy()) ** 2).sum(axis=0) / (matrix**2).sum(),
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        explained_variance_ratios,
        np.linalg.svdvals(matrix)[:3] ** 2 / (matrix**2).sum(),
        rtol=1e-5,
    )


def test_factor_count_does_not_exceed_matrix_rank(spark, inputs):
    returns = [0.01 * (day % 5 - 2) for day in range(40)]
    input_dir = inputs(
        historical_data=make_history_from_returns(
            {"A": returns, "B": returns, "C": returns, "FLAT": [0.0] * 40}
        )
    )
    expected = [(pair, 1, pytest.approx(3**-0.5), pytest.approx(1)) for pair in "ABC"]
    assert collect_rows(market_factors(spark, input_dir)) == expected


def test_clusters_are_converged_near_optimal_and_deterministic(spark, folder):
    actual = (
        cluster_pairs_by_behaviour(spark, folder)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    returns = build_return_matrix(folder).dropna(subset="BTC-USD")
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    np.testing.assert_allclose(actual["volatility"], returns.std())
    np.testing.assert_allclose(
        actual["correlation"], returns.corrwith(returns["BTC-USD"])
    )
    points = np.column_stack([actual["correlation"], np.log(actual["volatility"])])

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(initial_centroids):
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    rng = np.random.default_rng(5)
    distances = compute_squared_distances(actual["cluster"].to_numpy())
    assert set(actual["cluster"]) == set(range(5))
    assert distances.argmin(axis=1).tolist() == actual["cluster"].tolist()
    assert distances.min(axis=1).sum() <= 1.05 * min(
        compute_kmeans_cost(rng.permutation(points)[:5]) for _ in range(200)
    )
    assert (
        dict(collect_rows(cluster_pairs_by_behaviour(spark, folder), "id", "cluster"))
        == actual["cluster"].to_dict()
    )


@pytest.mark.parametrize(
    ("xs", "clusters"), [([0, 1e-4, 2e-4, 3e-4, 100], 5), ([1, 1, 2], 2)]
)
def test_all_clusters_are_used_given_enough_distinct_points(spark, xs, clusters):
    assert (
        len(
            fit_centroids(
                spark.createDataFrame(
                    [(float(x), 0.0) for x in xs], "x double, y double"
                ),
                5,
            )
        )
        == clusters
    )


def test_forecast_outperforms_naive_baseline_on_holdout(spark, folder, warehouse):
    forecast_df = forecast_volatility(spark, folder, warehouse=warehouse)
    query = f"""
        WITH {DAILY_CTES}
        SELECT id, day, abs(daily_return) AS actual_move, lag(abs(daily_return)) OVER pair AS naive_move FROM returns
        WINDOW pair AS (PARTITION BY id ORDER BY day) QUALIFY row_number() OVER pair > 7 AND day > max(day) OVER () - 30
    """
    assert_same_rows(forecast_df.drop("predicted_move"), run_sql(folder, query))
    moves = forecast_df.toPandas()
    mean_abs_errors = [
        (moves[prediction_col] - moves["actual_move"]).abs().mean()
        for prediction_col in ("predicted_move", "naive_move")
    ]
    assert moves["predicted_move"].between(0, np.inf, inclusive="left").all()
    assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]
    assert list(warehouse.read_result(ERRORS_TABLE).first()) == pytest.approx(
        mean_abs_errors
    )
    assert MoveModel.load(warehouse) != MoveModel()


@pytest.mark.parametrize("days", [38, 80])
def test_forecast_trains_on_small_datasets(spark, inputs, warehouse, days):
    rng = random.Random(6)
    input_dir = inputs(
        historical_data=make_history_from_returns(
            {"A": [rng.gauss(0, 0.02) for _ in range(days)]}
        )
    )
    assert (
        forecast_volatility(spark, input_dir, warehouse=warehouse)
        .where("predicted_move < 1")
        .count()
        == 30
    )
    assert MoveModel.load(warehouse) != MoveModel()


def test_fit_raises_when_not_converged(monkeypatch):
    noise = np.random.default_rng(7).standard_t(2, size=(2, 200))
    for module, fit in (
        (robust, lambda: fit_huber(*noise)),
        (regimes, lambda: regimes.estimate_storm_probabilities(noise[0])),
    ):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
        with pytest.raises(ArithmeticError, match="did not settle"):
            fit()


def test_forecast_has_no_lookahead_bias(spark, inputs):
    rng = random.Random(2)
    returns = {pair: [rng.gauss(0, 0.02) for _ in range(90)] for pair in "AB"}
    perturbed_returns = {
        pair: [*pair_returns[:75], *(3 * ret for ret in pair_returns[75:])]
        for pair, pair_returns in returns.items()
    }
    before, after = (
        collect_rows(
            forecast_volatility(
                spark, inputs(historical_data=make_history_from_returns(scenario))
            ),
            "day",
            "id",
            "predicted_move",
        )
        for scenario in (returns, perturbed_returns)
    )
    unaffected_count = sum(day <= timestamp_at(days=76).date() for day, *_ in before)
    assert unaffected_count and before[:unaffected_count] == after[:unaffected_count]
    assert before[unaffected_count] != after[unaffected_count]


def test_regimes_detect_synthetic_high_volatility_period(spark, inputs):
    rng = random.Random(4)
    high_vol_flags = [60 <= day < 100 for day in range(160)]
    returns = {
        f"P{index}": [
            rng.gauss(0, 0.05 if is_high_vol else 0.01)
            for is_high_vol in high_vol_flags
        ]
        for index in range(8)
    }
    returns["HAVEN"] = [
        0.03 if is_high_vol else -0.001 for is_high_vol in high_vol_flags
    ]
    returns["BADTICK"] = [{20: 999.0, 21: -0.999}.get(day, 0.002) for day in range(50)]
    input_dir = inputs(historical_data=make_history_from_returns(returns))

    predicted_flags = [
        regime == "stormy"
        for _, regime in collect_rows(
            market_regime_days(spark, input_dir), "day", "regime"
        )
    ]
    assert np.mean(np.equal(predicted_flags, high_vol_flags)) > 0.95
    is_preferred_regime = {
        (row.id, row.regime): row.suits_better
        for row in market_regimes(spark, input_dir).collect()
    }
    assert (
        is_preferred_regime["HAVEN", "stormy"],
        is_preferred_regime["HAVEN", "calm"],
    ) == (True, False)


def test_regime_statistics_match_daily_regime_labels(spark, awkward_dir):
    regime_by_day = dict(
        collect_rows(market_regime_days(spark, awkward_dir), "day", "regime")
    )
    returns = (
        build_return_matrix(awkward_dir)
        .rename(index=regime_by_day)
        .melt(ignore_index=False)
        .dropna()
    )
    expected = returns.groupby(["id", "day"])["value"].agg(["count", "mean", "std"])
    actual = (
        market_regimes(spark, awkward_dir)
        .toPandas()
        .set_index(["id", "regime"])
        .sort_index()
    )
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(
        actual[["days", "mean_return", "volatility"]], expected, atol=1e-12
    )
