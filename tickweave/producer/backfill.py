"""Backfill job that publishes landed candle arrays to the historical topic, one message per candle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.json_values import encode_json
from tickweave.functions.numbers import finite_or_null, parse_double, parse_integer
from tickweave.functions.times import utc_date
from tickweave.producer.landed import (
    CANDLE_FIELDS,
    HTTP_OK,
    get_candle_field,
    with_candle_entries,
)
from tickweave.progress import report
from tickweave.session import materialize
from tickweave.sources.inputs import read_payloads
from tickweave.sources.tables import ChangelogTable, TableSpec
from tickweave.sources.topics import Topic, Topics, message_columns
from tickweave.sources.warehouse import Warehouse

SKIPPED_RESPONSES = TableSpec(
    "skipped_candle_responses",
    """
    response_id bigint, run_time timestamp, product_id string, start_time timestamp, end_time timestamp,
    granularity int, reason string, run_date date
    """,
    partition_by="run_date",
    key=("response_id",),
)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with parsed ``candles``, or a ``reason`` for skipping the entire response."""
    all_have_close_field = F.forall(
        "entries",
        lambda entry: entry.isNotNull()
        & (F.size(entry) > CANDLE_FIELDS.index("close")),
    )
    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "failed_call")
        .when(F.col("entries").isNull(), "not_an_array")
        .when(~all_have_close_field, "malformed_candle")
    )
    candles = F.transform(
        "entries",
        lambda entry: F.struct(
            parse_integer(get_candle_field(entry, "time")).alias("epoch_seconds"),
            parse_double(get_candle_field(entry, "close")).alias("close"),
        ),
    )
    return (
        with_candle_entries(responses)
        .withColumn("reason", reason)
        .withColumn("candles", F.when(F.col("reason").isNull(), candles))
        .drop("body", "entries")
    )


def explode_candles(validated_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per candle, including its position in the response body."""
    return validated_responses.select(
        "response_id",
        "product_id",
        "fetched_at",
        F.posexplode("candles").alias("position", "candle"),
    ).select(
        "response_id",
        "position",
        F.col("product_id").alias("message_key"),
        "candle.epoch_seconds",
        finite_or_null(F.col("candle.close")).alias("close"),
        F.col("fetched_at").alias("ingestion_timestamp"),
    )


def candle_messages(candles: DataFrame) -> DataFrame:
    """Build one message per exploded candle, keyed by trading pair."""
    pair_id = F.col("message_key")
    value = F.struct(
        F.col("epoch_seconds").alias("timestamp"),
        "close",
        pair_id.alias("id"),
        "ingestion_timestamp",
    )
    return candles.select(
        *message_columns(F.col("ingestion_timestamp"), pair_id, encode_json(value))
    )


def publish_backfill(
    responses: DataFrame, topic: Topic, warehouse: Warehouse
) -> DataFrame:
    """Upsert skipped responses, publish the candles from valid responses, and return the validation results."""
    validated_responses = materialize(validate_responses(responses))
    skipped = validated_responses.filter(F.col("reason").isNotNull()).withColumn(
        "run_date", utc_date("run_time")
    )
    # Publish last so that a failure never leaves uncounted candles on the topic.
    ChangelogTable(warehouse, SKIPPED_RESPONSES).upsert(skipped)
    report(
        f"Sent {topic.publish(candle_messages(explode_candles(validated_responses)))} candles to {topic.name}"
    )
    return validated_responses


def backfill_candles_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    topics: Topics | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish landed candles to the historical topic and return one row per message."""
    topics = topics or Topics.scratch(spark)
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = read_payloads(spark, data_dir, "candle_responses", since)
    return explode_candles(publish_backfill(responses, topics.historical, warehouse))
