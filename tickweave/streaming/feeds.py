"""Feed definitions and decoders for product and candle messages, shared by streaming and batch jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.json_values import (
    as_string,
    is_blank,
    build_object_schema,
    decode_utf8,
    with_parsed_json,
    with_parsed_columns,
)
from tickweave.functions.numbers import parse_integer, parse_number
from tickweave.functions.times import candle_time, parse_instant, utc_date
from tickweave.sources.tables import HISTORICAL_DATA, MARKET_DATA, TableSpec
from tickweave.sources.topics import UNKNOWN_KEY, Topic, Topics

# Sort columns for messages with the same key: greater values mean the message was sent later.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")

_CANDLE_SCHEMA = build_object_schema(
    ["id"], ["timestamp", "close", "ingestion_timestamp"]
)
_PRODUCT_SCHEMA = build_object_schema(
    ["id", "base_currency", "quote_currency", "display_name", "status"],
    ["volume_30d", "price", "rank", "ingestion_timestamp"],
)


def decode_market(messages: DataFrame) -> DataFrame:
    """Decode product messages, adding the ``market_data`` columns and a rejection ``reason`` if invalid."""
    payload = F.col("json")
    # Derive both currencies from the ID if the base currency field is absent, but not if it is an explicit JSON null.
    derive_from_id = payload["base_currency"].isNull() & F.col("id").contains("-")
    currencies = {
        name: F.when(derive_from_id, F.get(F.split("id", "-", 2), index)).otherwise(
            as_string(payload[name])
        )
        for index, name in enumerate(("base_currency", "quote_currency"))
    }
    columns = {
        **currencies,
        "display_name": as_string(payload["display_name"]),
        "status": as_string(payload["status"]),
        "volume_30d": parse_number(payload["volume_30d"]),
        "price": parse_number(payload["price"]),
        "rank": parse_integer(payload["rank"]),
        "ingestion_timestamp": parse_instant(payload["ingestion_timestamp"]),
        "reason": _common_reject_reason(),
    }
    return (
        with_parsed_columns(
            _with_parsed_value(messages, _PRODUCT_SCHEMA),
            {"id": as_string(payload["id"])},
        )
        .withColumns(columns)
        .withColumn(
            "partition_date", utc_date(F.coalesce("ingestion_timestamp", "msg_time"))
        )
        .drop("json")
    )


def decode_candles(messages: DataFrame) -> DataFrame:
    """Decode candle messages, adding the ``historical_data`` columns and a rejection ``reason`` if invalid."""
    payload = F.col("json")
    columns = {
        "id": as_string(payload["id"]),
        "timestamp": candle_time(parse_integer(payload["timestamp"])),
        "close": parse_number(payload["close"]),
    }
    # A zero timestamp means the producer had none, so partition these candles by send date.
    partition_time = F.when(
        F.unix_seconds("timestamp") == 0, F.col("msg_time")
    ).otherwise(F.col("timestamp"))
    reason = (
        _common_reject_reason()
        .when(is_blank(payload["timestamp"]), "missing_timestamp")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )
    return (
        with_parsed_columns(_with_parsed_value(messages, _CANDLE_SCHEMA), columns)
        .withColumn(
            "ingestion_timestamp", parse_instant(payload["ingestion_timestamp"])
        )
        .withColumns({"partition_date": utc_date(partition_time), "reason": reason})
        .drop("json")
    )


def _with_parsed_value(messages: DataFrame, schema: str) -> DataFrame:
    return with_parsed_json(messages, decode_utf8(F.col("msg_value")), schema)


def _common_reject_reason() -> Column:
    return F.when(F.col("json").isNull(), "undecodable").when(
        F.col("id").isNull(), "missing_id"
    )


@dataclass(frozen=True)
class Feed:
    """A message type, defined by its input table (a copy of its topic), decoder and target table."""

    name: str
    input_table: str
    decode: Callable[[DataFrame], DataFrame]
    table: TableSpec

    def topic(self, topics: Topics) -> Topic:
        """Return the topic for this feed."""
        return getattr(topics, self.name)


MARKET = Feed("market", "market_messages", decode_market, MARKET_DATA)
HISTORICAL = Feed("historical", "candle_messages", decode_candles, HISTORICAL_DATA)
FEEDS = (MARKET, HISTORICAL)


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have no rejection reason."""
    return decoded.filter(F.col("reason").isNull())


def rejected(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected messages with their raw payloads, using the send date as the partition date."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit(feed.name).alias("topic"),
        "msg_partition",
        "msg_offset",
        "reason",
        F.coalesce("id", F.lit(UNKNOWN_KEY)).alias("message_key"),
        "msg_value",
        utc_date("msg_time").alias("partition_date"),
    )
