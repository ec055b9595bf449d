"""Repair and replay rejected candles. Some producers send timestamps in fractional seconds or milliseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.json_values import (
    build_object_schema,
    decode_utf8,
    with_parsed_json,
)
from tickweave.functions.numbers import floor_divide, parse_integer
from tickweave.functions.times import MAX_EPOCH_SECONDS, utc_date
from tickweave.progress import report
from tickweave.sources.files import stash
from tickweave.sources.tables import Load, ResultTable, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.consumer import Consumer
from tickweave.streaming.feeds import HISTORICAL, decode_candles

CANDLE_QUARANTINE = TableSpec(
    "candle_quarantine", schemas.REJECTED_MESSAGES, "partition_date"
)

# All replays share one load id, so each appends only the rows that earlier replays have not written.
REPLAY_LOAD = Load("replay")

# Thirteen-digit integers are treated as epoch milliseconds.
EPOCH_MILLIS_RANGE = (10**12, 10**13 - 1)


def repair_candles(rejected_messages: DataFrame) -> DataFrame:
    """Decode rejected messages, floor their timestamps to whole seconds, and flag the ``recovered`` rows."""
    payload = decode_utf8(F.col("msg_value"))
    raw_timestamp = F.col("json.timestamp")
    as_integer = parse_integer(raw_timestamp)
    as_decimal = raw_timestamp.try_cast("decimal(38,27)")
    is_unquoted_decimal = F.schema_of_variant(raw_timestamp).rlike("^(DECIMAL|DOUBLE)")
    seconds_from_millis = F.when(
        as_integer.between(*EPOCH_MILLIS_RANGE), floor_divide(as_integer, 1000)
    )
    seconds_from_decimal = F.when(
        is_unquoted_decimal & as_decimal.between(0, MAX_EPOCH_SECONDS),
        F.floor(as_decimal).cast("bigint"),
    )

    decoded = decode_candles(
        rejected_messages.withColumn("msg_time", F.lit(None).cast("timestamp"))
    )
    # Parse twice: as a string to distinguish 1 from 1.0, and as a variant to distinguish quoted from unquoted numbers.
    parsed_as_string = with_parsed_json(
        decoded, payload, build_object_schema([], ["timestamp"])
    ).withColumn("seconds", seconds_from_millis)
    return (
        with_parsed_json(parsed_as_string, payload, build_object_schema(["timestamp"]))
        .withColumn(
            "timestamp",
            F.timestamp_seconds(F.coalesce("seconds", seconds_from_decimal)),
        )
        .withColumn(
            "recovered", F.col("id").isNotNull() & F.col("timestamp").isNotNull()
        )
        .withColumn("partition_date", utc_date("timestamp"))
        .drop("json", "seconds", "msg_time")
    )


def replay_rejected(warehouse: Warehouse) -> DataFrame:
    """Idempotently append recovered candles to the candle table, and write the rest to ``candle_quarantine``."""
    consumer = Consumer(warehouse, HISTORICAL)
    repaired = stash(
        repair_candles(
            consumer.rejects.read().withColumnRenamed("partition_date", "sent_on")
        )
    )
    appended_count = consumer.table.append(repaired.filter("recovered"), REPLAY_LOAD)
    report(f"Stored {appended_count} repaired rows in {consumer.name}")
    unrecoverable = repaired.filter(~F.col("recovered")).withColumn(
        "partition_date", F.col("sent_on")
    )
    ResultTable(warehouse, CANDLE_QUARANTINE).overwrite(unrecoverable)
    candle_columns = ("id", "timestamp", "close", "partition_date")
    recovered_columns = (
        F.when(F.col("recovered"), F.col(name)).alias(name) for name in candle_columns
    )
    return repaired.select(
        "msg_partition", "msg_offset", "recovered", *recovered_columns
    )


def replay_rejected_candles(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Consume the candle topic, replay the rejected messages, and return the outcome for each one."""
    warehouse = warehouse or Warehouse.scratch(spark)
    Consumer(warehouse, HISTORICAL).drain_input(data_dir)
    return replay_rejected(warehouse)
