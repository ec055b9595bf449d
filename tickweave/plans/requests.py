"""Candle request plans. The exchange limits the time range of a request, so history is fetched in weekly chunks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BACKFILL_DAYS, GRANULARITIES, REQUEST_DAYS
from tickweave.functions.numbers import floor_divide, is_finite
from tickweave.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    seconds_between,
    shifted,
)
from tickweave.producer.landed import ProductResponses
from tickweave.producer.selection import (
    DEFAULT_SELECTION,
    SelectionSettings,
    select_top_products,
)
from tickweave.sources.files import stash
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse


def granularity_seconds(granularity: str | int) -> int:
    """Convert a granularity, given as a name such as ``ONE_HOUR`` or as a number of seconds, to seconds."""
    return int(GRANULARITIES.get(granularity, granularity))


def explode_request_chunks(df: DataFrame, end: Column | str, days: int) -> DataFrame:
    """Explode each row into request chunks covering the ``days`` before ``end``. The last chunk may be shorter."""
    day_offsets = F.lit(list(range(0, days, REQUEST_DAYS))).cast("array<int>")
    days_back = days - F.col("first_day")
    return df.select("*", F.posexplode(day_offsets).alias("chunk", "first_day")).select(
        *df.columns,
        "chunk",
        shifted(end, -days_back.cast("bigint") * DAY).alias("start_time"),
        shifted(
            end, -F.greatest(days_back - REQUEST_DAYS, F.lit(0)).cast("bigint") * DAY
        ).alias("end_time"),
    )


def plan_repairs(history: DataFrame, days: int = BACKFILL_DAYS) -> DataFrame:
    """Return the request chunks in the last ``days`` of history where a pair has at least one hour without a close.

    Chunks that end before a pair's first candle are skipped because the pair was not trading yet.
    """
    time_bounds = (
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    pairs = stash(history.groupBy("id").agg(*time_bounds))
    end_hour = (
        pairs.agg(time_bucket_index(F.max("last_seen"), HOUR)).first()[0] or 0
    ) + 1
    end = F.timestamp_seconds(F.lit(end_hour * HOUR))
    expected_chunks = explode_request_chunks(pairs, end, days).filter(
        F.col("end_time") > F.col("first_seen")
    )

    hour_offset = time_bucket_index("timestamp", HOUR) - (end_hour - days * 24)
    coverage = (
        history.filter(
            is_finite(F.col("close"))
            & (F.col("timestamp") >= shifted(end, -days * DAY))
        )
        .select("id", hour_offset.alias("hour"))
        .groupBy(
            "id",
            floor_divide(F.col("hour"), REQUEST_DAYS * 24).cast("int").alias("chunk"),
        )
        .agg(F.count_distinct("hour").alias("covered_hours"))
    )
    return (
        expected_chunks.join(coverage, ["id", "chunk"], "left")
        .select(
            "id",
            "chunk",
            "start_time",
            "end_time",
            floor_divide(seconds_between("start_time", "end_time"), HOUR).alias(
                "expected_hours"
            ),
            F.zeroifnull("covered_hours").alias("covered_hours"),
        )
        .filter(F.col("covered_hours") < F.col("expected_hours"))
    )


def backfill_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BACKFILL_DAYS,
    granularity: str = "ONE_HOUR",
    since: datetime | None = None,
    selection: SelectionSettings = DEFAULT_SELECTION,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the ``backfill_requests`` table: weekly requests covering ``days`` of history per run and top product."""
    warehouse = warehouse or Warehouse.scratch(spark)
    top_products = select_top_products(
        ProductResponses.read(spark, data_dir, since), selection
    )
    plan = explode_request_chunks(
        top_products.select("run_time", F.col("id").alias("product_id")),
        "run_time",
        days,
    )
    seconds = F.lit(granularity_seconds(granularity))
    return warehouse.overwrite(
        "backfill_requests", plan.withColumn("granularity", seconds)
    )


def backfill_repair_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BACKFILL_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the ``repair_requests`` table: only the weekly requests needed to fill gaps in the stored history."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.overwrite(
        "repair_requests", plan_repairs(read_history(spark, data_dir), days)
    )
