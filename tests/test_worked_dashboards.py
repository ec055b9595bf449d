"""Hand-computed test cases for dashboards and pair comparisons."""

from math import sqrt

from tests.support import about, timestamp_at, make_daily_candles, day, snapshot


def make_alternating_candles(pair, num_days, low=1.0):
    return make_daily_candles(
        pair,
        {
            day_offset: low * (1 + 2 * (day_offset % 2))
            for day_offset in range(num_days)
        },
    )


def test_year_performance_includes_window_start_and_keeps_earlier_base_price(run):
    candles = (
        make_daily_candles("BTC-USD", {0: 2.0, 34: 9.0, 35: 3.0})
        + make_daily_candles("A", {1: None, 400: 5.0})
        + make_daily_candles("OLD", {2: 1.0})
    )
    assert run("dashboard_year_performance", historical_data=candles) == [
        ("A", timestamp_at(days=400), None, False),
        ("BTC-USD", timestamp_at(days=35), 150.0, True),
    ]


def test_trading_activity_shows_latest_day_and_breaks_ties_by_id(run):
    snapshots = [
        snapshot("OLD", 0, 99.0),
        snapshot("B", 1, 2.0, 3.0),
        snapshot("A", 1, 3.0, 2.0),
        snapshot("C", 1, None),
    ]
    assert run("dashboard_trading_activity", market_data=snapshots) == [
        (day(1), "A", 1, 3.0, 2.0, 6.0, 0.5),
        (day(1), "B", 2, 2.0, 3.0, 6.0, 0.5),
        (day(1), "C", 3, None, 1.0, 0.0, 0.0),
    ]


def test_downsampling_keeps_weekly_endpoints_and_earliest_tied_extremes(run):
    candles = make_daily_candles(
        "A", {0: 2.0, 1: 8.0, 2: 8.0, 3: 3.0, 4: 2.0, 5: 4.0, 6: None, 7: 1.0}
    )
    assert run("chart_downsample", historical_data=candles) == [
        ("A", timestamp_at(days=0), day(0), 100.0),
        ("A", timestamp_at(days=1), day(0), 400.0),
        ("A", timestamp_at(days=5), day(0), 200.0),
        ("A", timestamp_at(days=7), day(7), 50.0),
    ]


def test_screener_keeps_listed_pair_without_candles(run):
    snapshots = [
        snapshot("GONE", 0),
        snapshot("A", 1, 2.0, 3.0),
        snapshot("NEW", 1, None),
    ]
    candles = make_daily_candles(
        "A", {**dict.fromkeys(range(9)), 0: 8.0, 1: 2.0, 8: 4.0}
    )
    assert run(
        "pair_screener", market_data=snapshots, historical_data=candles
    ) == about(
        ("A", 6.0, timestamp_at(days=8), 50.0, sqrt(2)), ("NEW", 0.0, None, None, None)
    )


def test_volatility_ranking_requires_ten_non_constant_closes_and_is_scale_invariant(
    run,
):
    short_series = make_alternating_candles("SHORT", 9) + make_daily_candles(
        "SHORT", {9: None}
    )
    constant_series = make_daily_candles("LEVEL", dict.fromkeys(range(10), 1.0))
    result = run(
        "most_volatile_pairs",
        historical_data=make_alternating_candles("A", 10)
        + make_alternating_candles("B", 10, 7.0)
        + short_series
        + constant_series,
    )
    stddev = sqrt(10 / 9)
    assert result == about(
        (day(0), "A", 1, 10, stddev, stddev / 2),
        (day(0), "B", 2, 10, 7 * stddev, stddev / 2),
    )


def test_comoving_pairs_require_thirty_overlapping_returns(run):
    constant_series = make_daily_candles("LEVEL", dict.fromkeys(range(40), 1.0))
    candles = (
        make_alternating_candles("A", 40)
        + make_alternating_candles("B", 31, 7.0)
        + make_alternating_candles("SHORT", 30)
        + constant_series
    )
    assert run("comoving_pairs", historical_data=candles) == about(("A", "B", 30, 1.0))


def test_correlation_matrix_includes_pair_without_candles(run):
    snapshots = [snapshot("A", 1), snapshot("NEW", 1, None)]
    assert run(
        "top_pairs_correlation_matrix",
        market_data=snapshots,
        historical_data=make_alternating_candles("A", 31),
    ) == about(
        ("A", "A", 30, 1.0),
        ("A", "NEW", 0, None),
        ("NEW", "A", 0, None),
        ("NEW", "NEW", 0, None),
    )
