"""Streaming deduplication of candle versions.

A duplicate may arrive a year after the original, so a watermark cannot bound Spark's state. The output table serves as
the state instead: each batch is anti-joined against only the month and ID bucket partitions its candles belong to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.times import utc_month
from tickweave.session import cached
from tickweave.sources.tables import (
    BUSY_WRITERS,
    ID_BUCKET,
    LOAD_ID,
    Load,
    AppendOnlyTable,
    TableSpec,
)
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import HISTORICAL, filter_valid_messages
from tickweave.streaming.runner import StreamJob

VERSION_KEY = ("id", "timestamp", "close")


class CandleDedupJob(StreamJob):
    """Appends candle versions that are not already in the output table."""

    name = "candle_versions"
    feed = HISTORICAL
    spec = TableSpec(
        name,
        "id string, timestamp timestamp, close double, month date",
        partition_by=f"month, {ID_BUCKET}",
        key=VERSION_KEY,
        writers=BUSY_WRITERS,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = AppendOnlyTable(warehouse, self.spec)

    def store(self, batch: DataFrame, load: Load) -> None:
        versions = (
            filter_valid_messages(self.decode(batch)).select(*VERSION_KEY).distinct()
        )
        with cached(versions.withColumn("month", utc_month("timestamp"))) as incoming:
            # Ignore rows from earlier attempts of this load, so a retried batch produces the same output.
            existing = self.table.stored(self.table.partitions_of(incoming)).filter(
                F.col(LOAD_ID) != load.id
            )
            existing = existing.join(
                incoming.select(F.col("id").alias("pair")).distinct(),
                F.expr("id = pair"),
                "left_semi",
            )
            join_conditions = [
                incoming[name].eqNullSafe(existing[name]) for name in VERSION_KEY
            ]
            self.table.append(
                incoming.join(existing, join_conditions, "left_anti"), load
            )

    def result(self) -> DataFrame:
        return self.table.read().select(*VERSION_KEY)


def stream_dedup_candles(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Remove duplicates caused by retries and repeated backfills from the candle stream, keeping revisions."""
    return CandleDedupJob(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)
