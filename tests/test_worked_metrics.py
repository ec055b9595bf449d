"""Hand-computed test cases for returns, volatility, beta and risk metrics."""

from math import nan, sqrt

from tests.support import about, timestamp_at, make_daily_candles, day

# Benchmark returns are 1, -1/4 and 1/2, and the pair's are double that. After a long gap, both prices stay constant.
BETA_TWO_HISTORY = [
    *make_daily_candles(
        "BTC-USD", {0: 8.0, 1: 16.0, 2: 12.0, 3: 18.0, 32: 18.0, 33: 18.0}
    ),
    *make_daily_candles("A", {0: 2.0, 1: 6.0, 2: 3.0, 3: 6.0, 32: 6.0, 33: 6.0}),
]


def test_returns_do_not_skip_missing_close_or_divide_by_zero(run):
    candles = make_daily_candles(
        "A", {0: 2.0, 1: 1.0, 2: nan, 3: 0.0, 5: 4.0}
    ) + make_daily_candles("A", {1: 3.0})
    assert run("simple_returns", historical_data=candles) == [
        ("A", timestamp_at(days=1), 3.0, 2.0, 0.5, 86_400),
        ("A", timestamp_at(days=2), None, 3.0, None, 86_400),
        ("A", timestamp_at(days=5), 4.0, 0.0, None, 172_800),
    ]


def test_null_close_counts_toward_eight_row_rolling_mean_window(run):
    result = run(
        "rolling_mean_price",
        historical_data=make_daily_candles(
            "A", {**dict.fromkeys(range(9)), 0: 9.0, 7: -1.0, 8: 3.0}
        ),
    )
    assert result[-2:] == [
        ("A", timestamp_at(days=7), day(7), 8, 4.0, -1.0, 9.0),
        ("A", timestamp_at(days=8), day(8), 9, 1.0, -1.0, 3.0),
    ]


def test_calendar_volatility_window_bounds_are_inclusive(run):
    result = run(
        "volatility_calendar_windows",
        historical_data=make_daily_candles(
            "A", {0: 1e9, 1: 1.0, 24: 3.0, 30: None, 31: 5.0}
        ),
    )
    assert result[-1:] == about(
        ("A", timestamp_at(days=31), None, sqrt(2), 2.0, None, sqrt(2) / 4, 2 / 3)
    )


def test_correlation_requires_two_returns(run):
    assert run("rolling_benchmark_correlation", historical_data=BETA_TWO_HISTORY)[
        :2
    ] == about(
        ("A", timestamp_at(days=1), None, None, None),
        ("A", timestamp_at(days=2), 1.0, 2.5 / sqrt(2), 1.25 / sqrt(2)),
    )


def test_calendar_beta_is_null_for_zero_variance_window(run):
    assert run("beta_calendar_windows", historical_data=BETA_TWO_HISTORY)[2:5] == about(
        ("A", timestamp_at(days=3), 2.0, 2.0, 2.0),
        ("A", timestamp_at(days=32), None, None, 2.0),
        ("A", timestamp_at(days=33), None, None, 2.0),
    )


def test_daily_beta_excludes_returns_across_gaps_and_uses_thirty_day_lookback(run):
    assert run("beta_on_daily_closes", historical_data=BETA_TWO_HISTORY)[:4] == about(
        ("A", day(1), 2.0, 1.0, 1, None),
        ("A", day(2), -0.5, -0.25, 2, 2.0),
        ("A", day(3), 1.0, 0.5, 3, 2.0),
        ("A", day(33), 0.0, 0.0, 2, 2.0),
    )


def test_zero_benchmark_return_counts_as_up_market(run):
    assert run("up_down_market_beta", historical_data=BETA_TWO_HISTORY)[:2] == about(
        ("A", "down", 1, 0, -0.5, None), ("A", "up", 3, 2, 1.0, 2.0)
    )


def test_crossovers_ignore_equal_averages_and_initial_signal(run):
    candles = make_daily_candles(
        "A", {**dict.fromkeys(range(30), 10.0), 30: 11.0, 31: None, 40: 2.0, 41: 2.0}
    )
    assert run("moving_average_crossovers", historical_data=candles) == about(
        ("A", day(40), "below", 9.0, 293 / 30)
    )


def test_risk_profile_requires_thirty_returns_and_counts_tied_losses_separately(run):
    alternating_series = make_daily_candles(
        "A", {day_offset: 1.0 + day_offset % 2 for day_offset in range(31)}
    )
    constant_series = make_daily_candles("LEVEL", dict.fromkeys(range(31), 3.0))
    short_series = make_daily_candles("YOUNG", dict.fromkeys(range(30), 3.0))
    volatility = 0.75 * sqrt(30 / 29 * 365)
    assert run(
        "pair_risk_profile",
        historical_data=alternating_series + constant_series + short_series,
    ) == about(
        ("A", 30, volatility, 365 * 0.25 / volatility, -0.5, -0.5),
        ("LEVEL", 30, 0.0, None, 0.0, 0.0),
    )


def test_monthly_return_requires_previous_month(run):
    candles = make_daily_candles(
        "A", {0: 9.0, 30: 2.0, 31: 4.0, 60: 3.0, 125: 7.0}
    ) + make_daily_candles("BTC-USD", {5: 4.0, 59: 5.0, 60: None})
    assert run("monthly_excess_returns", historical_data=candles) == [
        ("A", day(31), 1.0, 0.25, 0.75),
        ("A", day(60), -0.25, None, None),
        ("BTC-USD", day(31), 0.25, 0.25, 0.0),
    ]
