"""Per-minute consumer throughput and idle topic detection."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.times import MINUTE, bucket_start, shifted, utc_month
from tickweave.jobs.drill import replay_topic
from tickweave.session import run_concurrently
from tickweave.sources.inputs import read_input
from tickweave.sources.tables import Load, AppendOnlyTable, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.consumer import Consumer
from tickweave.streaming.feeds import FEEDS, Feed
from tickweave.streaming.runner import run_streams

IDLE_THRESHOLD_SECONDS = 5 * MINUTE

_MINUTE_STATS_SCHEMA = "minute_start timestamp, stored bigint, rejected bigint, earliest timestamp, latest timestamp, month date"


class MonitoredConsumer(Consumer):
    """A consumer that also appends each batch's counts per minute of message time to ``<table>_minutes``."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse, feed)
        self.minutes = AppendOnlyTable(
            warehouse, TableSpec(f"{self.name}_minutes", _MINUTE_STATS_SCHEMA, "month")
        )

    def account(self, decoded: DataFrame, load: Load) -> None:
        super().account(decoded, load)
        minute_stats = decoded.groupBy(
            bucket_start("msg_time", MINUTE).alias("minute_start")
        ).agg(
            F.count_if(F.isnull("reason")).alias("stored"),
            F.count("reason").alias("rejected"),
            F.min("msg_time").alias("earliest"),
            F.max("msg_time").alias("latest"),
        )
        self.minutes.append(
            minute_stats.withColumn("month", utc_month("minute_start")), load
        )

    def load_report(self) -> DataFrame:
        """Return one row per minute with messages, aggregated across all batches.

        The window has a single partition, whose size is bounded by the number of minutes in the time range.
        """
        by_minute = self.minutes.read().groupBy(
            F.lit(self.feed.name).alias("topic"), "minute_start"
        )
        aggregations = {
            "stored": F.sum,
            "rejected": F.sum,
            "earliest": F.min,
            "latest": F.max,
        }
        window = Window.partitionBy("topic").orderBy("minute_start")
        follows_idle_gap = F.col("earliest") > shifted(
            F.lag("latest").over(window), IDLE_THRESHOLD_SECONDS
        )
        return (
            by_minute.agg(
                *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
            )
            .withColumn("total_stored", F.sum("stored").over(window))
            .withColumn("after_silence", F.coalesce(follows_idle_gap, F.lit(False)))
            .drop("earliest", "latest")
        )


def consumer_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics in several micro-batches, and report stored and rejected row counts per minute."""
    warehouse = Warehouse.scratch(spark)
    message_dfs = (read_input(spark, data_dir, feed.input_table) for feed in FEEDS)
    topics = run_concurrently(spark, *(partial(replay_topic, df) for df in message_dfs))
    consumers = [MonitoredConsumer(warehouse, feed) for feed in FEEDS]
    run_streams(spark, zip(consumers, topics, strict=True))
    return reduce(
        DataFrame.unionByName, (consumer.load_report() for consumer in consumers)
    )
