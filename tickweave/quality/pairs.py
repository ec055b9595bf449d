"""Pair-level data quality checks for stalled feeds and history split across id variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.times import utc_date
from tickweave.prices.candles import filter_priced_deliveries
from tickweave.prices.snapshots import dated_snapshots
from tickweave.sources.inputs import read_history, read_snapshots


def pair_freshness_report(
    spark: SparkSession, data_dir: str, *, grace_days: int = 2
) -> DataFrame:
    """Report whether each pair's candles lag behind its snapshots, since a stalled backfill raises no error.

    A pair is ``stale`` when its latest valid candle is more than ``grace_days`` older than its latest snapshot.
    """
    candles = filter_priced_deliveries(read_history(spark, data_dir)).select(
        "id", "timestamp"
    )
    snapshots = dated_snapshots(read_snapshots(spark, data_dir)).select(
        "id", "partition_date"
    )
    state = (
        F.when(F.col("last_candle").isNull(), "no_candles")
        .when(F.col("last_snapshot").isNull(), "no_snapshots")
        .when(F.col("days_behind") > grace_days, "stale")
        .otherwise("current")
    )
    return (
        candles.unionByName(snapshots, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("timestamp").alias("last_candle"),
            F.max("partition_date").alias("last_snapshot"),
        )
        .withColumn("days_behind", F.datediff("last_snapshot", utc_date("last_candle")))
        .withColumn("state", state)
    )


def id_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candle table ids that differ from a more frequent id only in case or surrounding spaces.

    Every metric treats a variant as a separate pair, so its candles are missing from the ``usual_id`` series.
    """
    id_variants = (
        read_history(spark, data_dir)
        .groupBy("id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("symbol", F.upper(F.trim("id")))
    )
    canonical_ids = id_variants.groupBy("symbol").agg(
        F.min_by("id", F.struct(-F.col("row_count"), "id")).alias("usual_id"),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        id_variants.join(canonical_ids, "symbol")
        .filter(F.col("id") != F.col("usual_id"))
        .drop("symbol")
    )
