"""Candle deduplication. Every backfill redelivers old candles, so the stored history contains many duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.numbers import finite_or_null, is_valid_price
from tickweave.functions.times import utc_date
from tickweave.operators.blocks import (
    BLOCK,
    IN_LANES,
    distribute_blocks,
    with_sized_block,
)
from tickweave.operators.versions import deduplicate_by_key
from tickweave.sources.inputs import read_history
from tickweave.sources.tables import ResultTable, TableSpec
from tickweave.sources.warehouse import Warehouse

CANDLE_KEY = ("id", "timestamp")

# Keep the latest delivery of a candle, breaking ties by the higher close.
DELIVERY_ORDER = ("ingestion_timestamp", "close")

CANDLES = TableSpec(
    "candles",
    f"{schemas.HISTORICAL_DATA}, deliveries bigint",
    "partition_date",
    key=CANDLE_KEY,
)


def latest_candles(
    history: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest delivery of each candle, even if its close is null. Non-finite closes become null.

    Additional ``columns`` of that delivery are kept and break remaining ties; ``aggregates`` cover all deliveries.
    """
    cleaned = history.withColumn("close", finite_or_null(F.col("close")))
    return deduplicate_by_key(
        cleaned, CANDLE_KEY, [*DELIVERY_ORDER, *columns], **aggregates
    )


def filter_priced_deliveries(history: DataFrame) -> DataFrame:
    """Return the deliveries whose close is a valid price."""
    return history.filter(is_valid_price(F.col("close")))


def priced_candles(history: DataFrame) -> DataFrame:
    """Return ``id``, ``timestamp`` and ``close`` from each candle's latest delivery with a valid price."""
    return deduplicate_by_key(
        filter_priced_deliveries(history), CANDLE_KEY, DELIVERY_ORDER
    ).drop("ingestion_timestamp")


def candle_series(history: DataFrame, *columns: str) -> DataFrame:
    """Return the closes and additional ``columns`` of :func:`latest_candles`, split into blocks for time windows."""
    return with_sized_block(
        latest_candles(history, *columns).drop("ingestion_timestamp"), history
    )


def distribute_latest_candles(
    history: DataFrame, *columns: str, buckets: int = 0
) -> tuple[DataFrame, int]:
    """Return :func:`latest_candles` partitioned by block into tasks of bounded size, and the number of tasks.

    Duplicates of a candle fall in the same block, so one shuffle handles both deduplication and partitioning.
    If ``buckets`` is set, that shuffle also lays out the rows for a weekly table with that many buckets of pairs.
    """
    order = [*DELIVERY_ORDER, *columns]
    deliveries = history.select(*CANDLE_KEY, *order).withColumn(
        "close", finite_or_null(F.col("close"))
    )
    partitioned, num_tasks = distribute_blocks(
        deliveries, lambda df: latest_candles(df, *columns), buckets
    )
    return (
        deduplicate_by_key(
            partitioned,
            ["id", BLOCK, "timestamp", *([IN_LANES] if buckets else [])],
            order,
        ),
        num_tasks,
    )


def priced_series(history: DataFrame) -> DataFrame:
    """Return :func:`priced_candles`, split into blocks for time windows."""
    return with_sized_block(priced_candles(history), history)


def first_candle() -> Column:
    """Return an aggregate that selects the latest delivery of the first candle, even if its close is null."""
    negated_timestamp = (-F.unix_micros("timestamp")).alias("earliness")
    return F.max(
        F.struct(
            negated_timestamp,
            "ingestion_timestamp",
            finite_or_null(F.col("close")).alias("close"),
        )
    )


def last_candle(condition: Column | None = None) -> Column:
    """Return an aggregate that selects the latest delivery of the last candle without deduplicating the others."""
    delivery = F.struct("timestamp", *DELIVERY_ORDER)
    return F.max(delivery if condition is None else F.when(condition, delivery))


def dedup_candles(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the ``candles`` table: one row per candle with its delivery count, partitioned by the candle's UTC date."""
    table = ResultTable(warehouse or Warehouse.scratch(spark), CANDLES)
    candles = latest_candles(read_history(spark, data_dir), deliveries=F.count("*"))
    return table.overwrite(candles.withColumn("partition_date", utc_date("timestamp")))
