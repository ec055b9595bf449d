"""Topic audits: rejected messages, fields dropped during loading, and topic-to-table reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.functions.json_values import (
    JSON_OBJECT_SCHEMA,
    as_text,
    is_blank,
    object_entries,
    decode_utf8,
    with_parsed_json,
)
from tickweave.operators.ranking import top_per_group
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.candles import CANDLE_KEY, latest_candles
from tickweave.progress import preview_rows
from tickweave.sources.inputs import read_history, read_input, read_payloads
from tickweave.sources.tables import ResultTable, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import (
    FEEDS,
    MESSAGE_ORDER,
    filter_valid_messages,
    decode_candles,
    rejected,
)

QUARANTINE = TableSpec("quarantine", schemas.REJECTED_MESSAGES, "partition_date")
SAMPLE_ROWS = 5

# A key is a heavy hitter if it accounts for at least 1 / HEAVY_KEY_DIVISOR of its partition's messages.
HEAVY_KEY_DIVISOR = 100


def sample_quarantine(quarantine: DataFrame) -> DataFrame:
    """Return the first ``SAMPLE_ROWS`` rejected messages per reason for manual inspection."""
    return top_per_group(
        quarantine,
        ["reason"],
        ["topic", "msg_partition", "msg_offset"],
        SAMPLE_ROWS,
        "sample",
    )


def quarantine_bad_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    samples: bool = True,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``quarantine`` table with rejected messages from both topics and their rejection reasons."""
    table = ResultTable(warehouse or Warehouse.scratch(spark), QUARANTINE)
    rejected_messages = (
        rejected(feed.decode(read_payloads(spark, data_dir, feed.input_table)), feed)
        for feed in FEEDS
    )
    quarantine = table.overwrite(reduce(DataFrame.unionByName, rejected_messages))
    if samples:
        preview_rows("Samples of rejected messages", sample_quarantine(quarantine))
    return quarantine


def undeclared_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-level message fields that are missing from the target table schema, with occurrence counts."""
    undeclared_fields = (
        with_parsed_json(
            read_payloads(spark, data_dir, feed.input_table),
            decode_utf8(F.col("msg_value")),
            JSON_OBJECT_SCHEMA,
        )
        .select(
            F.lit(feed.name).alias("topic"),
            "msg_time",
            F.inline(object_entries(F.col("json"))),
        )
        .filter(~F.col("key").isin(StructType.fromDDL(feed.table.schema).names))
        for feed in FEEDS
    )
    return (
        reduce(DataFrame.unionByName, undeclared_fields)
        .groupBy("topic", F.col("key").alias("field"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~is_blank(as_text(F.col("value")))).alias("filled"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's candles that are table-only, topic-only, or in both with matching or mismatched closes."""
    messages = filter_valid_messages(
        decode_candles(read_payloads(spark, data_dir, "candle_messages"))
    )
    topic_candles = deduplicate_by_key(messages, CANDLE_KEY, [*MESSAGE_ORDER, "close"])
    table_candles = latest_candles(read_history(spark, data_dir))
    in_table = F.col("in_table")
    in_topic = F.col("in_topic")
    return (
        table_candles.select(*CANDLE_KEY, F.struct("close").alias("in_table"))
        .join(
            topic_candles.select(*CANDLE_KEY, F.struct("close").alias("in_topic")),
            list(CANDLE_KEY),
            "full",
        )
        .groupBy("id")
        .agg(
            F.count_if(in_topic.isNull()).alias("only_in_table"),
            F.count_if(in_table.isNull()).alias("only_in_topic"),
            F.count_if(in_table == in_topic).alias("equal_close"),
            F.count_if(in_table != in_topic).alias("different_close"),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of a candle topic partition and so skew load towards one consumer.

    Keys repeat so often that partial aggregation before the shuffle is as cheap as a sketch and gives exact counts.
    """
    messages = read_input(spark, data_dir, "candle_messages")
    key_counts = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages")
    )
    partition_totals = key_counts.groupBy("msg_partition").agg(
        F.sum("messages").alias("partition_messages")
    )
    non_null_key_counts = key_counts.filter(F.col("msg_key").isNotNull())
    # A partition has at most HEAVY_KEY_DIVISOR heavy hitters, so prune the other keys before joining the totals.
    return (
        top_per_group(
            non_null_key_counts,
            ["msg_partition"],
            [F.desc("messages"), "msg_key"],
            HEAVY_KEY_DIVISOR,
            "place",
        )
        .join(partition_totals, "msg_partition")
        .filter(F.col("messages") * HEAVY_KEY_DIVISOR >= F.col("partition_messages"))
        .drop("place")
    )
