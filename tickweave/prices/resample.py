"""Resampling and forward-filling of close prices."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.defaults import GRANULARITIES
from tickweave.functions.numbers import floor_divide
from tickweave.functions.times import DAY, HOUR, MICROS_PER_SECOND, time_bucket_index
from tickweave.operators.blocks import BLOCK
from tickweave.operators.series import with_series_windows
from tickweave.prices.candles import distribute_latest_candles, priced_series
from tickweave.sources.inputs import read_history


def resample(
    candles: DataFrame, *granularities: str, tasks: int | None = None
) -> DataFrame:
    """Return the last close and the candle count per time bucket for each named granularity.

    Rows are partitioned by pair and day into ``tasks`` partitions. If it is omitted, Spark chooses the number.
    """
    # The finest buckets bound the rows per pair and day. Coarser ones are derived from them in one shuffle by day.
    base_seconds = math.gcd(*(GRANULARITIES[name] for name in granularities))
    # Candles already partitioned by block are pre-aggregated locally. A bucket spanning two blocks is merged later.
    group_keys = [name for name in ("id", BLOCK) if name in candles.columns]
    partial_buckets = (
        candles.filter(F.col("close").isNotNull())
        .groupBy(
            *group_keys,
            (time_bucket_index("timestamp", base_seconds) * base_seconds).alias("start")
        )
        .agg(
            F.max("timestamp").alias("time"),
            F.max_by("close", "timestamp").alias("close"),
            F.count("*").alias("rows"),
        )
        .select(
            "id",
            time_bucket_index("time", DAY).alias("day"),
            "start",
            "time",
            "close",
            "rows",
        )
    )
    partitioned = (
        partial_buckets.repartition(tasks, "id", "day") if tasks else partial_buckets
    )
    # Take each bucket's result from its last row. Unlike groupBy, this needs no in-memory hash table of all buckets.
    day_window = Window.partitionBy("id", "day").orderBy("time")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjacent_starts = {
        "previous": F.lag("start").over(day_window),
        "next": F.lead("start").over(day_window),
    }
    bucket_start = _align_start(F.col("seconds"))
    return (
        partitioned.withColumns(
            {**adjacent_starts, "seen": F.sum("rows").over(running_window)}
        )
        .withColumn(
            "buckets",
            F.array(*(_bucket(name, running_window) for name in granularities)),
        )
        .select("id", "start", "next", "close", "seen", F.inline("buckets"))
        .filter(
            F.col("next").isNull() | (F.col("next") >= bucket_start + F.col("seconds"))
        )
        .withColumns(
            {
                "bucket_start": F.timestamp_seconds(bucket_start),
                "candles": F.col("seen") - F.col("earlier"),
            }
        )
        .select("id", "granularity", "bucket_start", "close", "candles")
    )


def _bucket(granularity: str, running_window: WindowSpec) -> Column:
    """Build a struct for a row's bucket: its granularity, its length and the count of ``earlier`` candles that day."""
    seconds = F.lit(GRANULARITIES[granularity])
    prior_count = F.when(
        F.col("previous") < _align_start(seconds), F.col("seen") - F.col("rows")
    ).otherwise(0)
    return F.struct(
        F.lit(granularity).alias("granularity"),
        seconds.alias("seconds"),
        F.max(prior_count).over(running_window).alias("earlier"),
    )


def _align_start(seconds: Column) -> Column:
    return F.col("start") - F.pmod("start", seconds)


def forward_fill_grid(
    candles: DataFrame, step_seconds: int = HOUR, max_age_seconds: int = DAY
) -> DataFrame:
    """Forward-fill each close onto a regular grid until the next candle, while its age is below ``max_age_seconds``."""
    step_micros = step_seconds * MICROS_PER_SECOND
    candle_micros = F.unix_micros("timestamp")
    expiry_micros = F.least(
        F.coalesce(F.unix_micros("next_timestamp"), candle_micros + 1),
        candle_micros + max_age_seconds * MICROS_PER_SECOND,
    )
    grid_time = F.timestamp_micros(F.col("point") * step_micros)
    return (
        with_series_windows(
            candles,
            lambda window: {"next_timestamp": F.lead("timestamp").over(window)},
            after=1,
        )
        .withColumns(
            {
                "first": floor_divide(candle_micros + step_micros - 1, step_micros),
                "last": floor_divide(expiry_micros - 1, step_micros),
            }
        )
        .filter(F.col("first") <= F.col("last"))
        .withColumn("point", F.explode(F.sequence("first", "last")))
        .select(
            "id",
            grid_time.alias("grid_time"),
            "close",
            F.col("timestamp").alias("source_timestamp"),
            (grid_time != F.col("timestamp")).alias("filled"),
        )
    )


def resample_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every pair's closes to each granularity that the exchange offers, from one minute to one day."""
    candles, tasks = distribute_latest_candles(read_history(spark, data_dir))
    return resample(candles, *GRANULARITIES, tasks=tasks)


def fill_hourly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair's closes on an hourly grid, forward-filling the last known close for less than a day."""
    return forward_fill_grid(
        priced_series(read_history(spark, data_dir))
    ).withColumnRenamed("grid_time", "hour_start")
