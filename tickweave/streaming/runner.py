"""Shared infrastructure for streaming jobs: checkpointing, triggers and graceful shutdown."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweave.defaults import (
    BATCHES_PER_COMPACTION,
    CONSUMER_GROUP_SUFFIX,
    FLUSH_SECONDS,
)
from tickweave.session import table_settings, repartition_small_scan
from tickweave.sources.files import exists
from tickweave.sources.inputs import input_topic
from tickweave.sources.tables import ChangelogTable, Load, Table
from tickweave.sources.topics import Topic
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import Feed

log = logging.getLogger(__name__)

POLL_SECONDS = 1


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming query.

    With ``once``, the query stops after processing all available messages; otherwise it triggers every
    ``flush_seconds``. Each ``group_suffix`` has its own checkpoint: a new suffix starts from the earliest message and
    an existing one resumes.
    """

    once: bool = True
    flush_seconds: int = FLUSH_SECONDS
    group_suffix: str = CONSUMER_GROUP_SUFFIX
    batches_per_compaction: int = BATCHES_PER_COMPACTION

    def trigger(self) -> dict:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True}
            if self.once
            else {"processingTime": f"{self.flush_seconds} seconds"}
        )


RUN_ONCE = RunOptions()


class StreamJob(ABC):
    """Base class for jobs that stream one topic into warehouse tables.

    Spark commits a batch to the checkpoint only after :meth:`store` returns. A failed or interrupted batch is therefore
    replayed after a restart with the same rows and load id, so :meth:`store` must be idempotent.
    """

    name: str
    feed: Feed
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, messages pass through unchanged."""
        return messages

    @abstractmethod
    def store(self, batch: DataFrame, load: Load) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def tables(self) -> list[Table]:
        """Return the tables held as attributes of this job. The job is their only writer."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def decode(self, batch: DataFrame) -> DataFrame:
        """Decode a batch of messages on all cores, even if the topic has few partitions."""
        return self.feed.decode(repartition_small_scan(batch))

    def start(self, topic: Topic, options: RunOptions = RUN_ONCE) -> StreamingQuery:
        """Start the streaming query without blocking."""
        checkpoint_dir = (
            f"{self.warehouse.folder}/_progress/{self.name}-{options.group_suffix}"
        )
        # After a restart, we cannot tell which batches were already started until Spark delivers the first one.
        last_started_batch_id = (
            math.inf if exists(self.warehouse.spark, checkpoint_dir) else -1
        )
        for table in self.tables():
            table.recover()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal last_started_batch_id
            is_new, last_started_batch_id = batch_id > last_started_batch_id, batch_id
            # The query id is stored in the checkpoint, so a query with a new checkpoint never reuses a load id.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "The batch has no stream id; PySpark's pinned thread mode must be on"
                )
            self.store(batch, Load(f"{query_id}-{batch_id}", is_new))
            log.info("Stored batch %d of %s in %s", batch_id, topic.name, self.name)
            if (batch_id + 1) % options.batches_per_compaction == 0:
                for table in self.tables():
                    if isinstance(table, ChangelogTable):
                        table.compact()

        return (
            self.prepare(topic.stream(self.warehouse.spark))
            .writeStream.foreachBatch(process_batch)
            .queryName(f"{self.warehouse.dataset}.{self.name}")
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**options.trigger())
            .start()
        )

    def run(self, topic: Topic, options: RunOptions = RUN_ONCE) -> DataFrame:
        """Run the streaming query until it terminates, and return the result."""
        run_streams(self.warehouse.spark, [(self, topic)], options)
        return self.result()

    def drain_input(self, data_dir: str) -> DataFrame:
        """Process all messages in the feed's input table under ``data_dir``, and return the result."""
        return self.run(
            input_topic(self.warehouse.spark, data_dir, self.feed.input_table)
        )


def run_streams(
    spark: SparkSession,
    jobs: Iterable[tuple[StreamJob, Topic]],
    options: RunOptions = RUN_ONCE,
) -> None:
    """Run jobs concurrently until all terminate. On a failure or interrupt, stop all queries and re-raise."""
    running = []
    with table_settings(spark), ThreadPoolExecutor(1) as pool:
        try:
            for job, topic in jobs:
                running.append(job.start(topic, options))
            # Wait in a worker thread: interrupting this one during a JVM call would also close the queries' connections.
            pool.submit(_await_all, running).result()
        finally:
            for query in running:
                query.stop()


def _await_all(running: list[StreamingQuery]) -> None:
    while running:
        running = [
            query for query in running if not query.awaitTermination(POLL_SECONDS)
        ]
