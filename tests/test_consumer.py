"""Tests for message decoding and loading. All messages, including the corrupt ones, are synthetic."""

import re
import signal
import threading
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    timestamp_at,
    candle,
    publish_messages,
    list_data_files,
    messages,
    collect_rows,
)
from tickweave import schemas
from tickweave.jobs.drill import FailingConsumer
from tickweave.jobs.monitoring import MonitoredConsumer
from tickweave.quality.messages import (
    quarantine_bad_messages,
    sample_quarantine,
    undeclared_fields_report,
)
from tickweave.sources.tables import ChangelogTable, Load
from tickweave.streaming.consumer import Consumer, consume, summarise_ledger
from tickweave.streaming.feeds import (
    HISTORICAL,
    MARKET,
    filter_valid_messages,
    decode_candles,
    decode_market,
)
from tickweave.streaming.live_pairs import LiveProducts
from tickweave.streaming.replay import replay_rejected
from tickweave.streaming.runner import RunOptions


def decoded(spark, decode, payloads, *columns):
    decoded_df = decode(spark.createDataFrame(messages(*payloads), schemas.MESSAGES))
    return [row[1:] for row in collect_rows(decoded_df, "msg_offset", *columns)]


def test_derives_currencies_from_id_only_when_base_currency_is_absent(spark):
    payloads = [
        {"id": "A-B-C", "quote_currency": "USD"},
        {"id": "A-B", "base_currency": None, "quote_currency": "USD"},
        {"id": "A", "quote_currency": "USD"},
        {"id": "-"},
    ]
    actual = decoded(spark, decode_market, payloads, "base_currency", "quote_currency")
    assert actual == [("A", "B-C"), (None, "USD"), (None, "USD"), ("", "")]


def test_reports_first_matching_rejection_reason(spark):
    payloads = [
        b"\xff{}",
        {"timestamp": "x"},
        {"id": "A", "timestamp": ""},
        {"id": "A", "timestamp": 1.5},
    ]
    actual = decoded(
        spark, decode_candles, [*payloads, candle("A", timestamp_at(), "?")], "reason"
    )
    assert actual == [
        ("undecodable",),
        ("missing_id",),
        ("missing_timestamp",),
        ("bad_timestamp",),
        (None,),
    ]


def test_candle_with_zero_timestamp_is_partitioned_by_message_date(spark):
    payloads = [{"id": "A", "timestamp": 0}, candle("A", timestamp_at(hours=23.5), 1)]
    assert decoded(spark, decode_candles, payloads, "partition_date") == [
        (timestamp_at(days=400).date(),),
        (timestamp_at().date(),),
    ]


@pytest.mark.parametrize("after_storing", [False, True])
def test_failed_load_raises_and_retry_writes_exactly_once(
    warehouse, topics, after_storing
):
    publish_messages(
        topics.historical,
        messages(
            candle("A", timestamp_at(), 1), candle("A", timestamp_at(), 1), b"junk"
        ),
    )
    with pytest.raises(StreamingQueryException, match="broken off"):
        FailingConsumer(warehouse, 1, after_storing).run(topics.historical)
    consumer = Consumer(warehouse, HISTORICAL)
    assert consumer.result().count() == (2 if after_storing else 0)
    assert consumer.run(topics.historical).count() == 2
    assert collect_rows(
        consumer.rejects.read(), "msg_offset", "reason", "msg_value"
    ) == [(2, "undecodable", b"junk")]
    assert collect_rows(summarise_ledger(warehouse)) == [
        ("historical", 0, 2, 1, 1, 0, 2)
    ]


def test_interrupt_stops_stream_without_data_loss(spark, warehouse, topics):
    class InterruptedConsumer(Consumer):
        def store(self, batch_df, load):
            self.table.append(filter_valid_messages(self.decode(batch_df)), load)
            signal.pthread_kill(threading.main_thread().ident, signal.SIGINT)
            super().store(batch_df, Load(load.id))

    publish_messages(topics.market, messages({"id": "A"}, {"id": "B"}))
    with pytest.raises(KeyboardInterrupt):
        InterruptedConsumer(warehouse, MARKET).run(
            topics.market, RunOptions(once=False)
        )
    assert not spark.streams.active
    assert collect_rows(Consumer(warehouse, MARKET).run(topics.market), "id") == [
        ("A",),
        ("B",),
    ]
    assert collect_rows(summarise_ledger(warehouse), "loaded") == [(2,)]


def test_existing_consumer_group_resumes_and_new_group_starts_from_earliest(
    warehouse, topics
):
    consumer = Consumer(warehouse, MARKET)
    assert consumer.run(topics.market).isEmpty()
    publish_messages(topics.market, messages({"id": "A"}))
    assert collect_rows(consumer.run(topics.market), "id") == [("A",)]
    publish_messages(topics.market, messages({"id": "B"}, first_offset=1))
    assert collect_rows(consumer.run(topics.market), "id") == [("A",), ("B",)]
    assert consumer.run(topics.market, RunOptions(group_suffix="other")).count() == 4


def test_loads_only_selected_feeds(warehouse, topics):
    publish_messages(topics.market, messages({"id": "A"}))
    publish_messages(topics.historical, messages(candle("A", timestamp_at(), 1)))
    consume(warehouse, topics, [HISTORICAL])
    assert collect_rows(summarise_ledger(warehouse), "topic") == [("historical",)]


def test_running_consumer_picks_up_new_messages(warehouse, topics):
    consumer = Consumer(warehouse, MARKET)
    query = consumer.start(topics.market, RunOptions(once=False, flush_seconds=1))
    try:
        for offset in range(2):
            publish_messages(topics.market, messages({"id": "A"}, first_offset=offset))
            # The first call may return after a poll that started before the message was published.
            query.processAllAvailable()
            query.processAllAvailable()
            assert consumer.result().count() == offset + 1
    finally:
        query.stop()


def test_stream_periodically_compacts_changelog_tables(warehouse, topics, monkeypatch):
    monkeypatch.setattr(
        ChangelogTable, "compact", partialmethod(ChangelogTable.compact, max_files=1)
    )
    job = LiveProducts(warehouse)
    for offset, expected_file_count in enumerate([1, 2, 1]):
        publish_messages(topics.market, messages({"id": "A"}, first_offset=offset))
        assert collect_rows(
            job.run(topics.market, RunOptions(batches_per_compaction=3)), "messages"
        ) == [(offset + 1,)]
        assert len(list_data_files(job.table)) == expected_file_count


def test_message_with_duplicate_nested_key_is_not_dropped(spark, inputs):
    payload = b'{"id": "A", "status": {"a": 1, "a": 2}, "x": {"a": 1, "a": 2}}'
    assert decoded(spark, decode_market, [payload], "id", "status", "reason") == [
        ("A", None, None)
    ]
    assert collect_rows(
        undeclared_fields_report(spark, inputs(market_messages=messages(payload))),
        "field",
    ) == [("x",)]


def test_replayed_batch_is_reported_once(spark, warehouse, capsys):
    consumer = MonitoredConsumer(warehouse, MARKET)
    valid_payload = b'{"id": "A"}'
    first_batch = [(359, valid_payload), (660, b"junk")]
    late_batch = [(0, valid_payload), (59, valid_payload)]
    for load_id, batch in (
        ("first", first_batch),
        ("first", first_batch),
        ("late", late_batch),
    ):
        rows = [
            (second, 0, timestamp_at(seconds=second), None, payload)
            for second, payload in batch
        ]
        consumer.store(spark.createDataFrame(rows, schemas.MESSAGES), Load(load_id))
    assert re.findall(r"Stored (\d+) rows in market_data", capsys.readouterr().err) == [
        "1",
        "0",
        "2",
    ]
    assert [row[1:] for row in collect_rows(consumer.load_report())] == [
        (timestamp_at(), 2, 0, 2, False),
        (timestamp_at(minutes=5), 1, 0, 3, False),
        (timestamp_at(minutes=11), 0, 1, 3, True),
    ]


def test_replay_loads_repaired_candles_once_and_quarantines_the_rest(
    spark, warehouse, topics
):
    recoverable = [60.9, 60.9, 0.5, 10**12 + 999, f" {10**12} "]
    unrecoverable = ["60.9", -0.5, 1e12, 10**11, 9999999999.5]
    publish_messages(
        topics.historical,
        messages(*({"id": "A", "timestamp": ts} for ts in recoverable + unrecoverable)),
    )
    consumer = Consumer(warehouse, HISTORICAL)
    consumer.run(topics.historical)
    assert collect_rows(replay_rejected(warehouse), "msg_offset", "recovered") == [
        (n, n < 5) for n in range(10)
    ]
    files_before = list_data_files(consumer.table)
    replay_rejected(warehouse)
    assert list_data_files(consumer.table) == files_before

    publish_messages(
        topics.historical,
        messages({"id": "A", "timestamp": 60.0}, {"timestamp": 1.5}, first_offset=10),
    )
    consumer.run(topics.historical)
    replay_rejected(warehouse)
    assert [
        ts.timestamp() for (ts,) in collect_rows(consumer.result(), "timestamp")
    ] == [0, 60, 60, 60, 1e9, 1e9]
    quarantined = collect_rows(
        spark.table(warehouse.qualified("candle_quarantine")), "msg_offset", "reason"
    )
    assert quarantined == [
        *((offset, "bad_timestamp") for offset in range(5, 10)),
        (11, "missing_id"),
    ]


def test_quarantine_keeps_all_rejects_and_samples_five_per_reason(
    spark, inputs, warehouse, capsys
):
    input_dir = inputs(market_messages=messages(*[b"junk"] * 8, {}))
    quarantine_df = quarantine_bad_messages(spark, input_dir, warehouse=warehouse)
    assert quarantine_df.count() == 9
    assert capsys.readouterr().err.count("undecodable") == 5
    assert collect_rows(sample_quarantine(quarantine_df).groupBy("reason").count()) == [
        ("missing_id", 1),
        ("undecodable", 5),
    ]
