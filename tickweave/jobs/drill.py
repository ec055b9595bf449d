"""A fault-injection recovery drill for the candle consumer.

Whether a load is idempotent depends on the cluster's storage and output committer. The drill loads a copy of the topic
into a scratch warehouse on that cluster, and injects failures just before and just after a batch is written.
"""

import logging
import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.numbers import is_finite
from tickweave.jobs.setup import import_table
from tickweave.session import run_concurrently
from tickweave.sources.files import new_scratch_path
from tickweave.sources.inputs import read_input
from tickweave.sources.tables import HISTORICAL_DATA, INITIAL_LOAD, LOAD_ID, Load
from tickweave.sources.topics import FolderTopic
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.consumer import Consumer
from tickweave.streaming.feeds import HISTORICAL, MESSAGE_ORDER

log = logging.getLogger(__name__)

BATCHES = 3


class FailingConsumer(Consumer):
    """A candle consumer that fails on its ``batch``-th batch, either before or after storing it."""

    def __init__(self, warehouse: Warehouse, batch: int, after_storing: bool):
        super().__init__(warehouse, HISTORICAL)
        self.batches_left = batch
        self.after_storing = after_storing
        self.broke = False

    def store(self, batch: DataFrame, load: Load) -> None:
        self.batches_left -= 1
        if self.batches_left or self.after_storing:
            super().store(batch, load)
        if not self.batches_left:
            self.broke = True
            raise OSError(f"Load {load.id} was broken off by the recovery drill")

    def run_until_broken(self, topic: FolderTopic) -> None:
        """Run until the injected failure and log it. Re-raise any other failure."""
        try:
            self.run(topic)
        except StreamingQueryException:
            if not self.broke:
                raise
            failure_point = "after" if self.after_storing else "before"
            log.warning(
                "A load failed %s its rows were stored; progress was not advanced",
                failure_point,
            )


def replay_topic(messages: DataFrame, batches: int = BATCHES) -> FolderTopic:
    """Copy messages to a scratch topic that replays them in approximately ``batches`` micro-batches."""
    num_files = max(batches, messages.rdd.getNumPartitions())
    topic = FolderTopic(
        "replay",
        new_scratch_path(messages.sparkSession),
        math.ceil(num_files / batches),
    )
    messages.repartitionByRange(num_files, *MESSAGE_ORDER).write.parquet(topic.path)
    return topic


def consume_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the candle topic to the history table across failures and restarts, and return row counts per pair."""
    warehouse = Warehouse.scratch(spark)
    table, topic = run_concurrently(
        spark,
        lambda: import_table(warehouse, HISTORICAL_DATA, data_dir),
        lambda: replay_topic(read_input(spark, data_dir, HISTORICAL.input_table)),
    )

    FailingConsumer(warehouse, batch=1, after_storing=True).run_until_broken(topic)
    FailingConsumer(warehouse, batch=2, after_storing=False).run_until_broken(topic)
    Consumer(warehouse, HISTORICAL).run(topic)
    # The final restart is a no-op because there are no new messages.
    Consumer(warehouse, HISTORICAL).run(topic)

    return (
        table.stored()
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(LOAD_ID) != INITIAL_LOAD.id).alias("appended"),
            F.count_distinct("timestamp").alias("candles"),
            F.count_if(is_finite(F.col("close"))).alias("priced"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
