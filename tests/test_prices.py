"""Tests for cross rates, candle validation and deduplication."""

import random

import pytest

from tests.support import assert_same_rows, timestamp_at, collect_rows
from tickweave.prices.bars import daily_bars_from_responses
from tickweave.prices.candles import dedup_candles, latest_candles
from tickweave.prices.cross_rates import compute_cross_rates


def breadth_first_search(edges):
    routes, frontier = {}, {(run_time, "USD"): (0, None, 1.0) for run_time, *_ in edges}
    while frontier:
        routes |= frontier
        frontier = {
            (run_time, base): (
                frontier[run_time, quote][0] + 1,
                product,
                price * frontier[run_time, quote][2],
            )
            for run_time, product, base, quote, price in sorted(edges, reverse=True)
            if (run_time, quote) in frontier and (run_time, base) not in routes
        }
    return routes


def test_cross_rates_match_breadth_first_search(spark):
    rng = random.Random(8)
    currencies = ["USD", *(f"C{i}" for i in range(60))]
    edges = [
        (
            timestamp_at(days=i % 3),
            f"P{i}",
            *rng.choices(currencies, k=2),
            rng.choice([0.5, 2.0, 4.0]),
        )
        for i in range(330)
    ]
    routes = breadth_first_search(edges)
    products = spark.createDataFrame(
        edges, ["run_time", "id", "currency", "quote_currency", "price"]
    )
    assert 60 < len(routes) < 170
    assert collect_rows(compute_cross_rates(products)) == sorted(
        (*key, *route) for key, route in routes.items() if route[0]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [("Z-C Z-Y Y-C A-Z", (3, "A-Z", 8.0)), ("B-C D-B A-D", (4, "A-D", 16.0))],
    ids=["shorter", "tied"],
)
def test_cross_rates_select_best_route_regardless_of_discovery_order(
    spark, pairs, expected
):
    product_ids = f"C-USD C-EUR EUR-USD A-P P-Q Q-R R-USD {pairs}".split()
    edges = [(timestamp_at(), pair, *pair.split("-"), 2.0) for pair in product_ids]
    products = spark.createDataFrame(
        edges, ["run_time", "id", "currency", "quote_currency", "price"]
    )
    assert collect_rows(
        compute_cross_rates(products).filter("currency = 'A'"), "hops", "via_id", "rate"
    ) == [expected]


def test_cross_rates_match_breadth_first_search_on_deep_branching_graphs(spark):
    rng = random.Random(3)
    currencies = ["USD", *(f"C{i}" for i in range(24))]
    edges = [
        (
            timestamp_at(days=run),
            f"{base}-{quote}",
            base,
            quote,
            rng.choice([0.5, 2.0, 4.0]),
        )
        for run in range(200)
        for i, base in enumerate(currencies)
        for quote in rng.sample(currencies[max(i - 4, 0) : i + 2], rng.randint(1, 2))
    ]
    routes = breadth_first_search(edges)
    products = spark.createDataFrame(
        edges, ["run_time", "id", "currency", "quote_currency", "price"]
    )
    assert max(hops for hops, *_ in routes.values()) > 8
    assert collect_rows(compute_cross_rates(products)) == sorted(
        (*key, *route) for key, route in routes.items() if route[0]
    )


def test_cross_rates_resolve_long_quote_chain(spark):
    currencies = ["USD", *(f"C{i}" for i in range(1, 2001))]
    edges = [
        (timestamp_at(), f"{base}-{quote}", base, quote, 1.001)
        for quote, base in zip(currencies, currencies[1:], strict=False)
    ]
    products = spark.createDataFrame(
        edges, ["run_time", "id", "currency", "quote_currency", "price"]
    )
    expected = [
        (hops, currencies[hops], pytest.approx(1.001**hops)) for hops in range(1, 2001)
    ]
    assert (
        collect_rows(compute_cross_rates(products), "hops", "currency", "rate")
        == expected
    )


def test_invalid_entries_are_quarantined_with_reason(spark, inputs, warehouse):
    # The invalid entries are synthetic test data.
    body = '[[60, 1, 3, 2, 2, 5], [0, 1], [-1, 1, 3, 2, 2, 5], [0, 1, 3, 2, "?", 5], [0, 1, 3, 2, 9, 5], "text"]'
    input_dir = inputs(
        candle_responses=[
            (
                7,
                timestamp_at(),
                "A-USD",
                timestamp_at(),
                timestamp_at(),
                60,
                timestamp_at(),
                200,
                body,
            )
        ]
    )
    assert collect_rows(
        daily_bars_from_responses(spark, input_dir, warehouse=warehouse),
        "vwap",
        "candles",
    ) == [(2.0, 1)]
    reasons = [
        "wrong_shape",
        "bad_time",
        "unreadable_number",
        "outside_range",
        "wrong_shape",
    ]
    invalid_entries = collect_rows(
        warehouse.read_result("unsound_candle_entries"),
        "response_id",
        "position",
        "reason",
    )
    assert invalid_entries == [
        (7, position, reason) for position, reason in enumerate(reasons, 1)
    ]


def test_deduplication_is_idempotent(spark, awkward_dir, warehouse):
    deduplicated = dedup_candles(spark, awkward_dir, warehouse=warehouse).drop(
        "deliveries"
    )
    assert_same_rows(
        latest_candles(deduplicated, "partition_date").select(deduplicated.columns),
        deduplicated,
    )
