"""Tests for folder-backed and Kafka topics."""

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, collect_rows
from tickweave.sources.inputs import input_topic
from tickweave.sources.topics import (
    Topics,
    message_columns,
    from_kafka_records,
    to_kafka_records,
)


def test_folder_topic_assigns_increasing_offsets_and_partitions_by_key(spark, topics):
    for payload in ("first", "second"):
        messages = spark.range(30).select(
            *message_columns(
                F.lit(timestamp_at()), (F.col("id") % 5).cast("string"), F.lit(payload)
            )
        )
        assert topics.market.publish(messages) == 30
    stored = collect_rows(
        topics.market.read(spark), "msg_offset", "msg_value", "msg_key", "msg_partition"
    )
    assert len({offset for offset, *_ in stored}) == 60
    assert [value for _, value, *_ in stored] == [b"first"] * 30 + [b"second"] * 30
    assert len({(key, partition) for *_, key, partition in stored}) == 5


def test_kafka_connector_options_and_record_conversion(spark, topics):
    historical = Topics.on_kafka("broker:9092", "ticks", batch_size=100).historical
    assert (
        historical.writer_options()["topic"]
        == historical.reader_options()["subscribe"]
        == "ticks-historical"
    )
    assert historical.writer_options()["kafka.acks"] == "all"
    assert historical.reader_options().items() >= {
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "100"),
    }

    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka_records(
        spark.createDataFrame([(b"k", b"v", "ticks", 2, 7, timestamp_at())], schema)
    )
    assert messages.dtypes == topics.market.read(spark).dtypes
    assert collect_rows(messages) == [(7, 2, timestamp_at(), b"k", b"v")]
    assert collect_rows(to_kafka_records(messages), "key", "value") == [(b"k", b"v")]


def test_missing_input_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="candle_messages"):
        input_topic(spark, str(tmp_path), "candle_messages")
