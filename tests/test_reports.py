"""Tests for reports and audits on small, hand-verifiable inputs. The invalid response bodies are synthetic."""

import json
import math

import pytest

from tests.support import timestamp_at, make_daily_candles, day, snapshot


def test_breadth_lookback_is_thirty_days_not_thirty_rows(run):
    gap_rows = make_daily_candles(
        "GAP", {**dict.fromkeys(range(31), 9.0), 71: 5.0, 72: 6.0}
    )
    boundary_rows = make_daily_candles(
        "EDGE", {41: 9.0, 42: 2.0, 70: None, 71: 3.0, 72: 4.0}
    )
    flat_rows = make_daily_candles("LEVEL", {0: 1.0, 71: 2.0, 72: 2.0})
    new_pair_rows = make_daily_candles("YOUNG", {71: 2.0, 72: 1.0})
    result = run(
        "market_breadth",
        historical_data=gap_rows + boundary_rows + flat_rows + new_pair_rows,
    )
    assert result[-2:] == [(day(71), 4, 0, 0, 0, 0), (day(72), 4, 2, 1, 2, 0)]


def test_lead_lag_detects_one_day_lag(run):
    closes = {day_offset: 2 + math.sin(day_offset**2) for day_offset in range(31)}
    lagged_rows = make_daily_candles(
        "LATE", {day_offset + 1: close for day_offset, close in closes.items()}
    )
    flat_rows = make_daily_candles("FLAT", dict.fromkeys(closes, 1.0))
    result = run(
        "benchmark_lead_lag",
        historical_data=make_daily_candles("BTC-USD", closes) + lagged_rows + flat_rows,
    )
    assert result == [
        ("BTC-USD", 0, 30, pytest.approx(1)),
        ("FLAT", 0, 30, None),
        ("LATE", 1, 30, pytest.approx(1)),
    ]


def test_spreads_exclude_crossed_and_incomplete_quotes(run):
    quotes = [
        ("A", "99", "101"),
        ("A", 5, 5),
        ("A", 3, 2),
        ("A", None, 2),
        ("A", 0, 2),
        ("B", 3, 2),
    ]
    tickers = [
        (
            0,
            timestamp_at(),
            pair,
            timestamp_at(),
            200,
            json.dumps({"bid": bid, "ask": ask}),
        )
        for pair, bid, ask in quotes
    ]
    assert run("ticker_spread_report", ticker_responses=tickers) == [
        ("A", 3, 1, 100, 200),
        ("B", 1, 1, None, None),
    ]


def test_pair_is_stale_after_more_than_two_days(run):
    history = (
        make_daily_candles("A", {0: 1.0})
        + make_daily_candles("B", {0: 1.0, 3: None})
        + make_daily_candles("C", {0: 1.0})
        + make_daily_candles("D", {0: 0.0})
    )
    snapshots = [snapshot("A", 2), snapshot("B", 3), snapshot("D", 0)]
    result = run(
        "pair_freshness_report", historical_data=history, market_data=snapshots
    )
    assert [row[3:] for row in result] == [
        (2, "current"),
        (3, "stale"),
        (None, "no_snapshots"),
        (None, "no_candles"),
    ]


def test_canonical_id_is_most_frequent_variant_with_lexicographic_tiebreak(run):
    history = [
        (pair, timestamp_at(), None) for pair in ("a", "a", "A", " A", "B", "b", "C")
    ]
    assert run("id_variant_report", historical_data=history) == [
        (" A", 1, "a", 2),
        ("A", 1, "a", 2),
        ("b", 1, "B", 1),
    ]


def test_resample_bucket_includes_start_and_excludes_end(run):
    closes = [(0, 1.0), (30, 2.0), (299, 3.0), (299, -4.0), (300, 0.0), (310, None)]
    result = run(
        "resample_closes",
        historical_data=[
            ("A", timestamp_at(seconds=second), close) for second, close in closes
        ],
    )
    assert [row[2:] for row in result if row[1] == "FIVE_MINUTE"] == [
        (timestamp_at(), 3.0, 3),
        (timestamp_at(minutes=5), 0.0, 1),
    ]
    assert [row[2:] for row in result if row[1] == "ONE_DAY"] == [
        (timestamp_at(), 0.0, 4)
    ]


def test_close_is_forward_filled_for_less_than_one_day(run):
    history = [
        ("A", timestamp_at(), 1.0),
        ("A", timestamp_at(), 2.0),
        ("A", timestamp_at(hours=3), None),
        ("A", timestamp_at(hours=30), 5.0),
    ]
    filled_rows = [
        ("A", timestamp_at(hours=hour), 2.0, timestamp_at(), hour > 0)
        for hour in range(24)
    ]
    assert run("fill_hourly_closes", historical_data=history) == [
        *filled_rows,
        ("A", timestamp_at(hours=30), 5, timestamp_at(hours=30), False),
    ]


def test_max_drawdown_ties_use_earliest_trough_and_latest_preceding_peak(run):
    history = make_daily_candles(
        "A", dict(enumerate([4.0, 4.0, 2.0, None, 4.0, 2.0]))
    ) + make_daily_candles("B", {0: 1.0, 1: 1.0})
    expected = [
        ("A", 0.5, timestamp_at(days=1), timestamp_at(days=2), timestamp_at(days=4)),
        ("B", 0.0, None, None, None),
    ]
    assert run("max_drawdown", historical_data=history) == expected


def test_top_rank_streak_spans_days_without_snapshots_and_ends_outside_limit(run):
    snapshots = [
        snapshot("A", 0),
        snapshot("B", 0),
        snapshot("A", 5),
        snapshot("A", 6, None),
        snapshot("B", 6),
    ]
    assert run(
        "top_twenty_spells", {"limit": 1}, market_data=[*snapshots, snapshot("A", 7)]
    ) == [
        ("A", day(0), day(5), 2, 1, False),
        ("A", day(7), day(7), 1, 1, True),
        ("B", day(6), day(6), 1, 1, False),
    ]


def test_market_index_uses_previous_day_weights(run):
    snapshots = [
        snapshot("A", 0, 3.0),
        snapshot("B", 0),
        snapshot("A", 1, price=2.0),
        snapshot("B", 1, 9.0),
    ]
    result = run(
        "notional_weighted_index",
        market_data=[*snapshots, snapshot("A", 4, price=None), snapshot("C", 4)],
    )
    assert result == [
        (day(0), 0, 1.0, 100.0),
        (day(1), 2, 1.75, 175.0),
        (day(4), 0, 1.0, 175.0),
    ]


def test_reverting_to_earlier_status_creates_new_version(run):
    statuses = [(0, None), (1, None), (2, "offline"), (2, "online"), (9, None)]
    assert run(
        "product_status_history",
        market_data=[snapshot("A", n, status=status) for n, status in statuses],
    ) == [
        ("A", timestamp_at(), timestamp_at(days=2), None, None, 2),
        ("A", timestamp_at(days=2), timestamp_at(days=9), "online", None, 1),
        ("A", timestamp_at(days=9), None, None, None, 1),
    ]


def test_trailing_returns_start_at_or_before_horizon(run):
    history = make_daily_candles(
        "A", {0: 1.0, 23: 2.0, 24: 3.0, 29: None, 30: 6.0}
    ) + make_daily_candles("ENDED", {1: 5.0})
    expected = [
        ("A", timestamp_at(days=30), 6.0, 1.0, 2.0, 5.0, None),
        ("ENDED", timestamp_at(days=1), 5.0, 0.0, 0.0, None, None),
    ]
    assert run("trailing_returns", historical_data=history) == expected


def test_row_can_fail_multiple_quality_checks(run):
    history = [
        ("A", timestamp_at(), math.nan, None, None),
        ("A", timestamp_at(), 0.0, timestamp_at(seconds=-0.5), day(1)),
    ]
    result = run(
        "warehouse_quality_report",
        historical_data=[
            *history,
            ("a", timestamp_at(), 1.0, timestamp_at(seconds=-9), day(0)),
        ],
    )
    assert result == [(day(0), 3, 2, 1, 1, 1, 2, 1, -1)]


def test_hour_without_close_is_reported_as_gap(run):
    history = [
        ("A", timestamp_at(hours=hour), close)
        for hour, close in ((0.99, 1.0), (1, -1.0), (2, None), (4, 1.0), (4, 1.0))
    ]
    assert run("candle_gap_report", historical_data=history) == [
        ("A", timestamp_at(hours=2), timestamp_at(hours=4), 2)
    ]


def test_revisions_are_ordered_by_ingestion_time_nulls_first_then_close(run):
    revisions = [
        ("A", timestamp_at(), 4.0, None),
        ("A", timestamp_at(), 5.0, timestamp_at(days=1)),
        ("A", timestamp_at(), 3.0, timestamp_at(days=1)),
        ("A", timestamp_at(), None),
    ]
    result = run(
        "candle_revision_report",
        historical_data=[
            *revisions,
            ("B", timestamp_at(), 1.0),
            ("B", timestamp_at(), 1.0),
        ],
    )
    assert result == [("A", timestamp_at(), 3, 3, 4.0, 5.0, 25.0)]


def test_momentum_backtest_has_no_lookahead_bias(run):
    history = make_daily_candles(
        "A", {0: 1.0, 7: 1.0, 28: 2.0, 35: 3.0, 42: 6.0}
    ) + make_daily_candles("B", {6: 2.0, 34: 4.0, 35: None})
    assert run(
        "backtest_momentum_portfolios",
        historical_data=history + make_daily_candles("C", {7: 1.0, 28: 9.0}),
    ) == [
        (day(35), 1, 1, 1.5, 150.0),
        (day(35), 3, 1, 1.0, 100.0),
        (day(42), 1, 1, 2.0, 300.0),
    ]
