"""Split each pair's time series into blocks that can be processed in parallel.

``Window.partitionBy("id")`` sends the busiest pair to a single task, and adaptive execution cannot split it. A block
covers 30 days of one pair (at most 43,200 one-minute candles), or a shorter interval for denser series.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    time_bucket_index,
    utc_week,
)
from tickweave.operators.joins import broadcast_if_small
from tickweave.session import materialize

# The column that holds the start of a row's block, in microseconds since the epoch.
BLOCK = "_block"
BLOCK_SECONDS = 30 * DAY
BLOCK_ROWS = 250_000

# Target rows per task, in whole blocks. Sorting this many rows takes tens of megabytes.
TASK_ROWS = 500_000

# Marker column for rows partitioned by block alone. Pairs in the same lane (hash sub-bucket) share block values.
IN_LANES = "_in_lanes"


def with_block(rows: DataFrame, seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add a calendar-based :data:`BLOCK` column unless the column already exists."""
    if BLOCK in rows.columns:
        return rows
    return rows.filter(F.col("id").isNotNull()).withColumn(
        BLOCK, _calendar_block(seconds)
    )


def _calendar_block(seconds: int = BLOCK_SECONDS) -> Column:
    # Nullable join keys make Spark add filters to one branch of a plan, which prevents exchange reuse.
    return F.coalesce(
        time_bucket_index("timestamp", seconds) * (seconds * MICROS_PER_SECOND),
        F.lit(0),
    )


def _week_block() -> Column:
    return F.coalesce(
        F.unix_date(utc_week("timestamp")).cast("bigint") * (DAY * MICROS_PER_SECOND),
        F.lit(0),
    )


def find_oversized_blocks(deliveries: DataFrame) -> DataFrame | None:
    """The calendar blocks with too many timestamps for one task, and how many ``parts`` they need; None without any.

    Repeated deliveries count once. Measuring takes a scan of two columns in which only sketches are shuffled.
    """
    block_sizes = (
        with_block(deliveries)
        .groupBy("id", BLOCK)
        .agg(F.ceil(_approx_distinct_timestamps() / BLOCK_ROWS).alias("parts"))
    )
    oversized = materialize(block_sizes.filter(F.col("parts") > 1))
    return None if oversized.isEmpty() else oversized


def with_sized_block(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add :data:`BLOCK`, with crowded calendar blocks cut into spans of no more than about :data:`BLOCK_ROWS` rows.

    The density is measured on the ``deliveries`` that the rows stem from. Wherever the cuts fall, no result changes.
    """
    blocked = with_block(rows)
    oversized = find_oversized_blocks(deliveries)
    if oversized is None:
        return blocked
    num_oversized = oversized.count()
    oversized_rows = with_block(deliveries).join(
        broadcast_if_small(oversized, num_oversized), ["id", BLOCK], "left_semi"
    )
    widths = broadcast_if_small(
        materialize(_estimate_span_widths(oversized_rows)), num_oversized
    )
    micros = F.unix_micros("timestamp")
    block_start = F.coalesce(micros - (micros - F.col(BLOCK)) % F.col("_width"), BLOCK)
    return blocked.join(widths, ["id", BLOCK], "left").select(
        *rows.drop(BLOCK).columns, block_start.alias(BLOCK)
    )


def _estimate_span_widths(deliveries: DataFrame) -> DataFrame:
    """Estimate how many microseconds :data:`BLOCK_ROWS` rows span at the row rate of each block's peak hour."""
    duration = F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))
    micros_per_row = (
        F.when(_approx_distinct_timestamps() > BLOCK_ROWS, duration).otherwise(
            HOUR * MICROS_PER_SECOND
        )
        / _approx_distinct_timestamps()
    )
    hourly = deliveries.groupBy("id", BLOCK, time_bucket_index("timestamp", HOUR)).agg(
        micros_per_row.alias("pace")
    )
    return hourly.groupBy("id", BLOCK).agg(
        F.ceil(F.min("pace") * BLOCK_ROWS).alias("_width")
    )


def _approx_distinct_timestamps() -> Column:
    return F.approx_count_distinct("timestamp", rsd=0.1)


def repartition_by_block(rows: DataFrame) -> DataFrame:
    """Co-locate each block's rows. Spark skips the shuffle if they are already partitioned this way."""
    return (
        rows.repartition(BLOCK)
        if IN_LANES in rows.columns
        else with_block(rows).repartition("id", BLOCK)
    )


def distribute_blocks(
    deliveries: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    buckets: int = 0,
) -> tuple[DataFrame, int]:
    """Repartition deliveries by block, about :data:`TASK_ROWS` rows per task. Return them and the partition count.

    Adaptive execution would size partitions by compressed bytes, a poor proxy for the in-memory size of candles.
    Only blocks with too many raw rows go through an extra shuffle for ``deduplicate`` and are then split.

    If ``buckets`` is set, for a table partitioned by week and pair bucket, blocks are weekly and assigned to lanes
    (see :data:`IN_LANES`). Each task then covers a few table partitions and can write them without another shuffle.
    """
    block = _week_block() if buckets else _calendar_block()
    block_key = ["id", BLOCK]
    blocked = deliveries.withColumn(BLOCK, block)
    block_sizes = materialize(blocked.groupBy(*block_key).count())
    is_oversized = F.col("count") > BLOCK_ROWS
    total_rows, num_oversized = block_sizes.agg(
        F.zeroifnull(F.sum("count")), F.count_if(is_oversized)
    ).first()
    if num_oversized:
        oversized = broadcast_if_small(block_sizes.filter(is_oversized), num_oversized)
        # Finding split points takes two more passes, so materialize these rows to avoid rescanning the other blocks.
        oversized_rows = materialize(
            deduplicate(blocked.join(oversized, block_key, "left_semi").drop(BLOCK))
        ).withColumn(BLOCK, block)
        blocked = blocked.join(oversized, block_key, "left_anti").unionByName(
            with_sized_block(oversized_rows, oversized_rows)
        )
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        math.ceil(total_rows / TASK_ROWS / parallelism), 1
    )
    if buckets:
        return (
            _in_lanes(blocked, block_sizes, buckets).repartition(num_partitions, BLOCK),
            num_partitions,
        )
    return blocked.repartition(num_partitions, *block_key), num_partitions


def _in_lanes(blocked: DataFrame, block_sizes: DataFrame, buckets: int) -> DataFrame:
    """Hash each bucket's pairs into lanes (sub-buckets) of about half of :data:`TASK_ROWS` in the peak week.

    A pair's lane number is added to all of its block values, which preserves their order.
    """
    peak_rows = (
        block_sizes.groupBy(BLOCK)
        .agg(F.sum("count").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        or 1
    )
    num_lanes = buckets * math.ceil(2 * peak_rows / TASK_ROWS / buckets)
    return blocked.withColumns(
        {
            BLOCK: F.col(BLOCK) + F.pmod(F.xxhash64("id"), F.lit(num_lanes)),
            IN_LANES: F.lit(True),
        }
    )


def block_window() -> WindowSpec:
    """Return a window partitioned by pair and block, ordered by timestamp."""
    return Window.partitionBy("id", BLOCK).orderBy("timestamp")
