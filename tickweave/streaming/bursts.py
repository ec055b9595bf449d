"""Sessionise the candle stream into bursts, which reveal producer restarts and how much data they resend.

Spark's session windows would process a pair's entire burst in one task and drop late messages. Instead, messages are
pre-aggregated by send time into slots the length of the session gap. A slot never spans two bursts, so sessionisation
runs on at most 48 rows per pair per day, and burst counts come from a regular aggregation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.times import MINUTE, time_bucket_index, shifted, utc_date
from tickweave.operators.joins import salted_join
from tickweave.session import cached, materialize
from tickweave.sources.tables import (
    BUSY_WRITERS,
    ID_BUCKET,
    ChangelogTable,
    Load,
    AppendOnlyTable,
    TableSpec,
)
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import HISTORICAL, filter_valid_messages
from tickweave.streaming.runner import StreamJob

SESSION_GAP_SECONDS = 30 * MINUTE


def _slot(time_col: str) -> Column:
    return time_bucket_index(time_col, SESSION_GAP_SECONDS)


def _slot_day() -> Column:
    return utc_date(F.timestamp_seconds(F.col("slot") * SESSION_GAP_SECONDS))


def _filter_active_bursts(bursts: DataFrame) -> DataFrame:
    return bursts.filter(~F.col("absorbed")).drop("absorbed", "day")


def count_deliveries_per_slot(messages: DataFrame) -> DataFrame:
    """Return the delivery count and the first and last send times for each candle in each slot."""
    return messages.groupBy("id", _slot("msg_time").alias("slot"), "timestamp").agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_sent"),
        F.max("msg_time").alias("last_sent"),
    )


def merge_spans_into_bursts(spans: DataFrame) -> DataFrame:
    """Merge each pair's spans (``first_sent`` to ``last_sent``) into bursts, keeping those with an ``is_new`` span."""
    pair_window = Window.partitionBy("id").orderBy("first_sent", "last_sent")
    max_previous_end = F.max("last_sent").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause",
            F.col("first_sent") > shifted(max_previous_end, SESSION_GAP_SECONDS),
        )
        .withColumn("burst", F.count_if("after_pause").over(pair_window))
        .groupBy("id", "burst")
        .agg(
            F.min("first_sent").alias("burst_start"),
            F.max("last_sent").alias("burst_end"),
            F.bool_or("is_new").alias("grew"),
        )
        .filter("grew")
        .select("id", "burst_start", "burst_end")
    )


class SendingBurstsJob(StreamJob):
    """Maintains each pair's bursts. A burst merged into an earlier one by late data is soft-deleted as ``absorbed``."""

    name = "sending_bursts"
    feed = HISTORICAL
    spec = TableSpec(
        name,
        """
        id string, burst_start timestamp, burst_end timestamp, messages bigint, candles bigint,
        oldest_candle timestamp, newest_candle timestamp, absorbed boolean, day date
        """,
        partition_by=f"day, {ID_BUCKET}",
        key=("id", "burst_start"),
    )
    sightings_spec = TableSpec(
        f"{name}_sightings",
        """
        id string, slot bigint, timestamp timestamp, messages bigint, first_sent timestamp, last_sent timestamp,
        day date
        """,
        partition_by=f"day, {ID_BUCKET}",
        cluster_by=("id", "slot", "timestamp"),
        writers=BUSY_WRITERS,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sightings = AppendOnlyTable(warehouse, self.sightings_spec)
        self.table = ChangelogTable(warehouse, self.spec)

    def store(self, batch: DataFrame, load: Load) -> None:
        with cached(
            count_deliveries_per_slot(filter_valid_messages(self.decode(batch)))
        ) as new_deliveries:
            self.sightings.append(new_deliveries.withColumn("day", _slot_day()), load)
            slots = materialize(self._slots_of_grown_bursts(new_deliveries))
        active_bursts = _filter_active_bursts(self.table.read_pairs(slots))
        tombstones = (
            active_bursts.withColumn("slot", _slot("burst_start"))
            .join(slots, ["id", "slot"])
            .filter(F.col("burst_start") != F.col("start"))
            .select(*active_bursts.columns, F.lit(True).alias("absorbed"))
        )
        changes = (
            self._recount(slots)
            .withColumn("absorbed", F.lit(False))
            .unionByName(tombstones)
        )
        self.table.upsert(changes.withColumn("day", utc_date("burst_start")))

    def result(self) -> DataFrame:
        return _filter_active_bursts(self.table.read())

    def _slots_of_grown_bursts(self, new_deliveries: DataFrame) -> DataFrame:
        """Return every ``slot`` of the bursts affected by ``new_deliveries``, along with the burst's ``start``."""
        new_spans = (
            new_deliveries.groupBy("id", "slot")
            .agg(F.min("first_sent"), F.max("last_sent"), F.lit(True))
            .drop("slot")
        )
        # Include absorbed bursts: an interrupted write may have stored their tombstones but not the merged burst.
        existing_bursts = self.table.read_pairs(new_spans)
        existing_spans = existing_bursts.select(
            "id", "burst_start", "burst_end", F.lit(False)
        )
        bursts = merge_spans_into_bursts(
            new_spans.union(existing_spans).toDF(
                "id", "first_sent", "last_sent", "is_new"
            )
        )
        burst_slots = F.explode(F.sequence(_slot("burst_start"), _slot("burst_end")))
        return bursts.select(
            "id", F.col("burst_start").alias("start"), burst_slots.alias("slot")
        )

    def _recount(self, slots: DataFrame) -> DataFrame:
        """Recompute aggregates for the bursts covering ``slots`` from all deliveries stored for those days."""
        deliveries = self.sightings.read(
            self.sightings.partitions_of(slots.withColumn("day", _slot_day()))
        )
        return (
            salted_join(deliveries, slots, ["id", "slot"], spread_by="timestamp")
            .groupBy("id", F.col("start").alias("burst_start"))
            .agg(
                F.max("last_sent").alias("burst_end"),
                F.sum("messages").alias("messages"),
                F.count_distinct("timestamp").alias("candles"),
                F.min("timestamp").alias("oldest_candle"),
                F.max("timestamp").alias("newest_candle"),
            )
        )


def stream_backfill_bursts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process the candle stream and return each pair's bursts, separated by gaps of more than 30 minutes."""
    return SendingBurstsJob(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)
