"""Tests for the producer's product selection and publishing. All responses, including malformed ones, are synthetic."""

import itertools
import json

import pytest

from tests.support import timestamp_at, collect_rows
from tickweave.plans.requests import backfill_request_plan
from tickweave.producer.backfill import SKIPPED_RESPONSES, backfill_candles_publish
from tickweave.producer.landed import ProductResponses
from tickweave.producer.selection import SelectionSettings, select_top_products
from tickweave.producer.service import BackfillError, producer_service_run
from tickweave.producer.snapshot import daily_snapshot_publish
from tickweave.sources.tables import ChangelogTable
from tickweave.sources.topics import Topics


def make_landed_tables(*products):
    """Build the three landed tables for one run from each product's listing, stats body and ticker body."""
    tables = {"product_listings": [], "stats_responses": [], "ticker_responses": []}
    for i, (listing, *bodies) in enumerate(products):
        tables["product_listings"].append(
            (i, timestamp_at(), json.dumps({"quote_currency": "USD", **listing}))
        )
        for table_name, body in zip(
            ("stats_responses", "ticker_responses"), bodies, strict=True
        ):
            if body is not None:
                tables[table_name].append(
                    (
                        i,
                        timestamp_at(),
                        listing["id"],
                        timestamp_at(),
                        200,
                        json.dumps(body),
                    )
                )
    return tables


def candle_responses(*responses):
    request = (
        timestamp_at(),
        "A-USD",
        timestamp_at(),
        timestamp_at(days=7),
        3600,
        timestamp_at(days=8),
    )
    return [
        (response_id, *request, *response)
        for response_id, response in enumerate(responses)
    ]


def read_topic_messages(spark, topic):
    return [
        (key.decode(), json.loads(value))
        for key, value in collect_rows(topic.read(spark), "msg_key", "msg_value")
    ]


@pytest.fixture
def one_product(inputs):
    listing = {
        "id": "A-USD",
        "limits": {"min": [1, None]},
        "note": None,
        "price": "stale",
    }
    return inputs(
        **make_landed_tables((listing, {"volume_30day": " 2.5 "}, {"price": 1e-7})),
        candle_responses=candle_responses(
            (200, '[[7200, 1, 1, 1, " 2.5 ", 1], ["soon", 1, 1, 1, "n/a"]]'),
            (200, "[[1, 1, 1, 1, 1], [1, 1]]"),
            (200, "<html>"),
            (None, "[]"),
            (200, "[]"),
        ),
    )


def test_selection_requires_stats_but_not_ticker(spark, inputs):
    input_dir = inputs(
        **make_landed_tables(
            ({"id": "no-ticker"}, {"volume_30day": "9"}, None),
            ({"id": "no-stats"}, None, {"price": "9"}),
            ({"id": "bad-volume"}, {"volume_30day": "n/a"}, {"price": "9"}),
            ({"id": "no-volume"}, {}, {"price": "9"}),
            ({"id": "empty-ticker"}, {"volume_30day": "9"}, {}),
            ({"id": "no-price"}, {"volume_30day": "9"}, {"bid": "1"}),
            ({"id": "whole"}, {"volume_30day": "1"}, {"price": "1"}),
        )
    )
    top_products = select_top_products(
        ProductResponses.read(spark, input_dir), SelectionSettings()
    )
    assert collect_rows(top_products, "rank", "id", "volume_30d", "price") == [
        (1, "whole", 1.0, 1.0),
        (2, "no-ticker", 9.0, None),
        (3, "no-volume", 0.0, 9.0),
        (4, "empty-ticker", 9.0, None),
        (5, "no-price", 9.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("selection", "picked"),
    [
        (SelectionSettings(1), "P11"),
        (SelectionSettings(1, rate_limited=True), "P9"),
        (SelectionSettings(1, quote_currency=""), "E"),
    ],
)
def test_selection_settings(spark, inputs, selection, picked):
    usd_products = [
        ({"id": f"P{i}"}, {"volume_30day": i}, {"price": 1}) for i in range(12)
    ]
    input_dir = inputs(
        **make_landed_tables(
            ({"id": "E", "quote_currency": "EUR"}, {"volume_30day": 99}, {"price": 1}),
            *usd_products,
        )
    )
    assert collect_rows(
        select_top_products(ProductResponses.read(spark, input_dir), selection), "id"
    ) == [(picked,)]


def test_snapshot_message_contains_full_listing(spark, one_product, topics):
    daily_snapshot_publish(spark, one_product, topics=topics)
    listing = {
        "id": "A-USD",
        "quote_currency": "USD",
        "limits": {"min": [1, None]},
        "note": None,
    }
    snapshot_fields = {
        "volume_30d": 2.5,
        "price": 1e-7,
        "rank": 1,
        "ingestion_timestamp": "2024-01-01T00:00:00.000000",
    }
    assert read_topic_messages(spark, topics.market) == [
        ("A-USD", listing | snapshot_fields)
    ]


def test_backfill_publishes_candles_and_records_skipped_responses(
    spark, one_product, topics, warehouse
):
    backfill_candles_publish(spark, one_product, topics=topics, warehouse=warehouse)
    common_fields = {"id": "A-USD", "ingestion_timestamp": "2024-01-09T00:00:00.000000"}
    assert topics.historical.name == f"{topics.market.name}-historical"
    assert read_topic_messages(spark, topics.historical) == [
        ("A-USD", {"timestamp": 7200, "close": 2.5, **common_fields}),
        ("A-USD", {"timestamp": None, "close": None, **common_fields}),
    ]
    skipped = collect_rows(
        ChangelogTable(warehouse, SKIPPED_RESPONSES).read(), "response_id", "reason"
    )
    assert skipped == [(1, "malformed_candle"), (2, "not_an_array"), (3, "failed_call")]


def test_reported_counts_match_topic_message_counts(
    spark, awkward_dir, topics, warehouse
):
    report = producer_service_run(
        spark, awkward_dir, topics=topics, warehouse=warehouse
    ).toPandas()
    assert report["candles_sent"].sum() == topics.historical.read(spark).count() > 0
    assert report["products_sent"].sum() == topics.market.read(spark).count() > 0


def test_since_filter_excludes_earlier_runs(spark, awkward_dir, topics, warehouse):
    report = producer_service_run(
        spark,
        awkward_dir,
        since=timestamp_at(days=1),
        topics=topics,
        warehouse=warehouse,
    )
    assert collect_rows(report, "run_time") == [
        (timestamp_at(days=1),),
        (timestamp_at(hours=26, microseconds=7),),
        (timestamp_at(days=9),),
    ]
    assert collect_rows(topics.market.read(spark).select("msg_time").distinct()) == [
        (timestamp_at(hours=26, microseconds=7),)
    ]


def test_backfill_failure_does_not_block_snapshot(
    spark, one_product, topics, warehouse
):
    class UnreachableTopic:
        name = "unreachable"

        def publish(self, messages):
            raise ConnectionError("no broker")

    degraded_topics = Topics(topics.market, UnreachableTopic())
    with pytest.raises(BackfillError) as exc_info:
        producer_service_run(
            spark, one_product, topics=degraded_topics, warehouse=warehouse
        )
    assert collect_rows(exc_info.value.report, "candles_sent", "products_sent") == [
        (0, 1)
    ]
    assert str(exc_info.value.__cause__) == "no broker"
    assert topics.market.read(spark).count() == 1


def test_sent_counts_are_written_to_stderr_without_logging_config(
    spark, one_product, topics, warehouse, capsys
):
    producer_service_run(spark, one_product, topics=topics, warehouse=warehouse)
    assert (
        "Sent 2 candles to market-data-historical\nSent 1 of 1 products to market-data"
        in capsys.readouterr().err
    )


def test_listing_with_duplicate_nested_key_is_published(spark, inputs, topics):
    tables = make_landed_tables(({"id": "A"}, {"volume_30day": 1}, {"price": 1}))
    tables["product_listings"] = [
        (
            0,
            timestamp_at(),
            '{"id": "A", "quote_currency": "USD", "x": {"a": 1, "a": 2}}',
        )
    ]
    daily_snapshot_publish(spark, inputs(**tables), topics=topics)
    assert [value["x"] for _, value in read_topic_messages(spark, topics.market)] == [
        {"a": 2}
    ]


@pytest.mark.parametrize(
    ("days", "borders"), [(0, []), (14, [-14, -7, 0]), (10, [-10, -3, 0])]
)
def test_backfill_requests_cover_range_without_gaps_or_overlaps(
    spark, one_product, warehouse, days, borders
):
    plan = backfill_request_plan(
        spark, one_product, days=days, granularity="ONE_DAY", warehouse=warehouse
    )
    intervals = itertools.pairwise(timestamp_at(days=boundary) for boundary in borders)
    expected = [
        (chunk, start, end, 86400) for chunk, (start, end) in enumerate(intervals)
    ]
    assert (
        collect_rows(plan, "chunk", "start_time", "end_time", "granularity") == expected
    )
