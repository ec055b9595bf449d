"""Data quality checks for stored candles: duplicates, gaps, revisions, price spikes and stale snapshot prices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.functions.numbers import (
    finite_or_null,
    is_finite,
    is_valid_price,
    relative_change,
)
from tickweave.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    bucket_start,
    seconds_between,
    shifted,
    utc_date,
    utc_month,
)
from tickweave.operators.series import asof_join, with_series_windows
from tickweave.prices.candles import CANDLE_KEY, priced_candles, priced_series
from tickweave.sources.inputs import read_history, read_snapshots

SPIKE_NEIGHBOURS = 5
SPIKE_MIN_CANDLES = 3
NON_SPIKE_RATIO_BOUNDS = (0.6, 1.5)

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate candles, invalid closes, mispartitioned rows and the maximum ingestion delay per day."""
    close = finite_or_null(F.col("close"))
    violations = {
        "missing_closes": close.isNull(),
        "nonpositive_closes": close <= 0,
        "misfiled": ~F.col("partition_date").eqNullSafe(utc_date("timestamp")),
        "missing_ingestion": F.col("ingestion_timestamp").isNull(),
    }
    candle_stats = (
        read_history(spark, data_dir)
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.max("ingestion_timestamp").alias("last_delivery"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    return candle_stats.groupBy(utc_date("timestamp").alias("day")).agg(
        F.sum("deliveries").alias("row_count"),
        F.count_distinct("id").alias("pairs"),
        F.sum(F.col("deliveries") - 1).alias("repeats"),
        *(F.sum(name).alias(name) for name in violations),
        F.max(seconds_between("timestamp", "last_delivery")).alias("max_delay_seconds"),
    )


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's gaps: consecutive hours with no finite close, between two hours that have one."""
    covered_hours = (
        read_history(spark, data_dir)
        .filter(is_finite(F.col("close")))
        .select("id", bucket_start("timestamp", HOUR).alias("timestamp"))
        .distinct()
    )
    missing_hours = (
        time_bucket_index("gap_end", HOUR) - time_bucket_index("timestamp", HOUR) - 1
    )
    return (
        with_series_windows(
            covered_hours,
            lambda window: {"gap_end": F.lead("timestamp").over(window)},
            after=1,
        )
        .select(
            "id",
            shifted("timestamp", HOUR).alias("gap_start"),
            "gap_end",
            missing_hours.alias("missing_hours"),
        )
        .filter(F.col("missing_hours") > 0)
    )


def candle_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candles whose close changed between deliveries, with the percentage change from first to last."""
    all_have_ingestion_time = F.count("ingestion_timestamp") == F.count("*")
    versions = (
        read_history(spark, data_dir)
        .filter(is_finite(F.col("close")))
        .groupBy(*CANDLE_KEY, "close")
        .agg(
            F.count("*").alias("deliveries"),
            F.when(all_have_ingestion_time, F.min("ingestion_timestamp")).alias(
                "first_seen"
            ),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )
    return (
        versions.groupBy(*CANDLE_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min(F.struct("first_seen", "close"))["close"].alias("first_close"),
            F.max(F.struct("last_seen", "close"))["close"].alias("final_close"),
        )
        .filter(F.col("versions") > 1)
        .withColumn(
            "revision_pct",
            100 * relative_change(F.col("final_close"), F.col("first_close")),
        )
    )


def price_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closes that are outliers against the centred rolling median, since they distort every metric."""

    def collect_window_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.collect_list("close").over(
                window.rowsBetween(-SPIKE_NEIGHBOURS, SPIKE_NEIGHBOURS)
            )
        }

    candles = priced_series(read_history(spark, data_dir))
    lower_median_index = ((F.size("nearby") - 1) / 2).cast("int")
    return (
        with_series_windows(
            candles,
            collect_window_closes,
            before=SPIKE_NEIGHBOURS,
            after=SPIKE_NEIGHBOURS,
        )
        .filter(F.size("nearby") >= SPIKE_MIN_CANDLES)
        .select(
            *CANDLE_KEY,
            "close",
            F.get(F.sort_array("nearby"), lower_median_index).alias("local_median"),
        )
        .withColumn("ratio", F.col("close") / F.col("local_median"))
        .filter(~F.col("ratio").between(*NON_SPIKE_RATIO_BOUNDS))
    )


def snapshot_price_vs_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot price with the pair's latest close in the preceding 24 hours to detect stale tickers."""
    snapshots = (
        read_snapshots(spark, data_dir)
        .filter(
            F.col("ingestion_timestamp").isNotNull() & is_valid_price(F.col("price"))
        )
        .groupBy("id", F.col("ingestion_timestamp").alias("snapshot_time"))
        .agg(F.max("price").alias("price"))
    )
    return asof_join(
        snapshots, priced_candles(read_history(spark, data_dir)), "snapshot_time", DAY
    ).select(
        *snapshots.columns,
        F.col("match.timestamp").alias("candle_time"),
        "match.close",
        (F.col("price") / F.col("match.close")).alias("price_ratio"),
    )


def approx_distinct_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct candles, pairs and cumulative distinct candles per ingestion month.

    The table is scanned once and only sketches are shuffled. The running total is the union of the monthly sketches.
    """
    monthly_sketches = (
        read_history(spark, data_dir)
        .filter(F.col("ingestion_timestamp").isNotNull())
        .groupBy(utc_month("ingestion_timestamp").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*CANDLE_KEY), SKETCH_BITS).alias(
                "candle_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64("id"), SKETCH_BITS).alias("pair_sketch"),
        )
    )
    return monthly_sketches.select(
        "month",
        "row_count",
        F.hll_sketch_estimate("candle_sketch").alias("candles"),
        F.hll_sketch_estimate("pair_sketch").alias("pairs"),
        F.hll_sketch_estimate(
            F.hll_union_agg("candle_sketch").over(Window.orderBy("month"))
        ).alias("candles_to_date"),
    )
