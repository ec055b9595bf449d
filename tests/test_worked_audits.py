"""Hand-computed test cases for audits, request plans and rankings. The malformed response bodies are synthetic."""

import json

from tests.support import timestamp_at, candle, make_daily_candles, messages, snapshot


def listings(*bodies):
    return [
        (index, timestamp_at(), json.dumps(body)) for index, body in enumerate(bodies)
    ]


def response(response_id, pair, body, status=200):
    return response_id, timestamp_at(), pair, timestamp_at(), status, json.dumps(body)


def test_price_spike_thresholds_are_exclusive(run):
    candles = make_daily_candles(
        "A", {0: 10.0, 1: 15.0, 2: 10.0, 3: None, 4: 16.0, 5: 6.0, 6: 5.0, 90: 10.0}
    )
    assert run(
        "price_spike_report",
        historical_data=candles + make_daily_candles("SHORT", {0: 1.0, 1: 9.0}),
    ) == [
        ("A", timestamp_at(days=4), 16.0, 10.0, 1.6),
        ("A", timestamp_at(days=6), 5.0, 10.0, 0.5),
    ]


def test_snapshot_joins_to_candle_at_most_one_day_older(run):
    snapshots = [
        snapshot("A", 1, price=2.0),
        snapshot("A", 1, price=3.0),
        snapshot("A", 2),
        snapshot("A", 3, price=None),
    ]
    assert run(
        "snapshot_price_vs_candle",
        market_data=snapshots,
        historical_data=make_daily_candles("A", {0: 2.0, 2: None}),
    ) == [
        ("A", timestamp_at(days=1), 3.0, timestamp_at(), 2.0, 1.5),
        ("A", timestamp_at(days=2), 1.0, None, None, None),
    ]


def test_fetch_failure_report_assigns_each_call_one_category(run):
    calls = [
        ("A", {}, None),
        ("A", {}, 200),
        ("B", {}, 429),
        ("B", {}, 500),
        ("C", [], 200),
    ]
    stats = [response(index, *call) for index, call in enumerate(calls)]
    candles = [
        (
            1,
            timestamp_at(),
            "A",
            timestamp_at(),
            timestamp_at(days=7),
            3600,
            timestamp_at(),
            200,
            "[]",
        )
    ]
    assert run(
        "fetch_failure_report", stats_responses=stats, candle_responses=candles
    ) == [
        (timestamp_at(), "candles", 1, 0, 0, 0, 0, 1, 0),
        (timestamp_at(), "stats", 5, 1, 1, 1, 1, 1, 2),
    ]


def test_reconciliation_uses_latest_message_and_null_safe_equality(run):
    payloads = [
        candle("A", timestamp_at(days=day_offset), close)
        for day_offset, close in [(1, "n/a"), (2, 9), (2, "2"), (3, 4), (4, 1)]
    ]
    stored_candles = make_daily_candles("A", {0: 1.0, 1: None, 2: 2.0, 3: 3.0})
    result = run(
        "reconcile_topic_with_table",
        historical_data=stored_candles,
        candle_messages=messages(*payloads, None),
    )
    assert result == [("A", 1, 1, 2, 1)]


def test_heavy_key_threshold_is_one_percent_of_total_including_null_keys(run):
    records = [
        (offset, 0, timestamp_at(), key)
        for offset, key in enumerate([b"A"] * 3 + [b"a"] + [None] * 296)
    ]
    assert run("approx_heavy_keys", candle_messages=records) == [(0, b"A", 3, 300)]


def test_repair_plan_starts_at_first_row_per_pair_and_counts_distinct_hours(run):
    complete_history = [("WHOLE", timestamp_at(hours=hour), 1.0) for hour in range(24)]
    incomplete_history = [
        ("A", timestamp_at(hours=-1), None),
        ("A", timestamp_at(), 1.0),
        ("A", timestamp_at(), 1.0),
        ("A", timestamp_at(minutes=59), 1.0),
    ]
    assert run(
        "backfill_repair_plan", historical_data=complete_history + incomplete_history
    ) == [
        ("A", 51, timestamp_at(days=-7), timestamp_at(), 168, 0),
        ("A", 52, timestamp_at(), timestamp_at(days=1), 24, 1),
    ]


def test_catalogue_keeps_listings_with_malformed_body_or_missing_id(run):
    result = run(
        "load_landed_listings",
        product_listings=listings({"id": "a", "quote_increment": " 0.5 "}, {}, []),
    )
    assert result == [
        (0, timestamp_at(), 1, True, "a", None, None, None, None, 0.5, "a"),
        (1, timestamp_at(), 2, True, None, None, None, None, None, None, "unknown"),
        (2, timestamp_at(), 3, False, None, None, None, None, None, None, None),
    ]


def test_ranking_breaks_ties_by_listing_order_and_uses_latest_response(run):
    listing_rows = listings(
        *({"id": pair, "quote_currency": "USD"} for pair in "BAD"), {"id": "C"}
    )
    stats = [
        response(index, pair, {"volume_30day": "2"})
        for index, pair in enumerate("ABCD")
    ]
    tickers = [response(index, pair, {"price": 3}) for index, pair in enumerate("ABD")]
    stats.append(response(9, "D", {}, 500))
    assert run(
        "rank_all_products",
        product_listings=listing_rows,
        stats_responses=stats,
        ticker_responses=tickers,
    ) == [
        (timestamp_at(), "A", "USD", 6.0, 2, 2),
        (timestamp_at(), "B", "USD", 6.0, 1, 1),
        (timestamp_at(), "C", None, 0.0, 3, 1),
    ]


def test_candidate_cap_counts_listings_without_id_but_not_other_currencies(run):
    bodies_with_id = ({"id": pair, "quote_currency": "USD"} for pair in "AB")
    listing_rows = listings(
        {"id": "E", "quote_currency": "EUR"},
        *[{"quote_currency": "USD"}] * 199,
        *bodies_with_id
    )
    stats = [response(index, pair, {}) for index, pair in enumerate("ABE")]
    result = run(
        "top_products_candidate_cap",
        product_listings=listing_rows,
        stats_responses=stats,
    )
    assert result == [(timestamp_at(), "A", 200, 0.0, 1)]
