"""Topic consumer that writes each message exactly once, to its warehouse table or to the rejected messages table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.progress import report
from tickweave.session import cached
from tickweave.sources.inputs import input_topic
from tickweave.sources.tables import Load, AppendOnlyTable, TableSpec
from tickweave.sources.topics import Topics
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import (
    FEEDS,
    HISTORICAL,
    MARKET,
    Feed,
    filter_valid_messages,
    rejected,
)
from tickweave.streaming.runner import RUN_ONCE, RunOptions, StreamJob, run_streams

_LEDGER_SCHEMA = "id string, loaded bigint, rejected bigint, first_offset bigint, last_offset bigint, msg_partition int"


class Consumer(StreamJob):
    """Appends a feed's valid messages to its table.

    Invalid messages go to ``<table>_rejected``. ``<table>_ledger`` records each batch's message counts and offsets.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse)
        self.feed = feed
        self.name = name = feed.table.name
        self.table = AppendOnlyTable(warehouse, feed.table)
        self.rejects = AppendOnlyTable(
            warehouse,
            TableSpec(f"{name}_rejected", schemas.REJECTED_MESSAGES, "partition_date"),
        )
        self.ledger = _ledger(warehouse, feed)

    def store(self, batch: DataFrame, load: Load) -> None:
        is_rejected = F.col("reason").isNotNull()
        decoded = (
            self.decode(batch)
            .withColumn("msg_value", F.when(is_rejected, F.col("msg_value")))
            .drop("msg_key")
        )
        # Write on the streaming query's own thread. On any other thread, Py4J would retry an interrupted write.
        with cached(decoded):
            row_count = self.table.append(filter_valid_messages(decoded), load)
            report(f"Stored {row_count} rows in {self.name} (load {load.id})")
            self.rejects.append(rejected(decoded, self.feed), load)
            self.account(decoded, load)

    def account(self, decoded: DataFrame, load: Load) -> None:
        """Record a decoded batch's message counts and offset ranges in the ledger."""
        entries = decoded.groupBy("msg_partition", "id").agg(
            F.count_if(F.isnull("reason")).alias("loaded"),
            F.count("reason").alias("rejected"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        self.ledger.append(entries, load)

    def result(self) -> DataFrame:
        return self.table.read()


def _ledger(warehouse: Warehouse, feed: Feed) -> AppendOnlyTable:
    return AppendOnlyTable(
        warehouse,
        TableSpec(f"{feed.table.name}_ledger", _LEDGER_SCHEMA, "msg_partition"),
    )


def consume(
    warehouse: Warehouse,
    topics: Topics,
    feeds: Sequence[Feed] = FEEDS,
    options: RunOptions = RUN_ONCE,
) -> None:
    """Consume the topics of ``feeds`` concurrently, each with its own checkpoint."""
    run_streams(
        warehouse.spark,
        [(Consumer(warehouse, feed), feed.topic(topics)) for feed in feeds],
        options,
    )


def summarise_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the loaded and rejected totals, number of pairs loaded and offset range for each topic partition."""
    ledgers = (
        _ledger(warehouse, feed).read().withColumn("topic", F.lit(feed.name))
        for feed in FEEDS
    )
    return (
        reduce(DataFrame.unionByName, ledgers)
        .groupBy("topic", "msg_partition")
        .agg(
            F.sum("loaded").alias("loaded"),
            F.sum("rejected").alias("rejected"),
            F.count_distinct(F.when(F.col("loaded") > 0, F.col("id"))).alias("pairs"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def consume_market_topic(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all available product messages into ``market_data`` and return the table."""
    return Consumer(warehouse or Warehouse.scratch(spark), MARKET).drain_input(data_dir)


def consume_candle_topic(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all available candle messages into ``historical_data`` and return the table."""
    return Consumer(warehouse or Warehouse.scratch(spark), HISTORICAL).drain_input(
        data_dir
    )


def consume_all_topics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all available messages from both topics concurrently and return a summary of counts and offsets."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume(
        warehouse,
        Topics(
            **{
                feed.name: input_topic(spark, data_dir, feed.input_table)
                for feed in FEEDS
            }
        ),
    )
    return summarise_ledger(warehouse)
