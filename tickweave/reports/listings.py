"""Reports on daily product snapshots: status history, top-ranking streaks and a market index."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.defaults import TOP_PRODUCTS
from tickweave.operators.blocks import with_sized_block
from tickweave.operators.series import with_series_windows, with_series_position
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.snapshots import daily_snapshots, top_pairs_by_notional
from tickweave.session import materialize
from tickweave.sources.inputs import read_snapshots
from tickweave.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("status", "display_name")


def build_status_history(market: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a product's snapshots with the same status and display name."""
    timestamped = market.withColumnRenamed("ingestion_timestamp", "timestamp").filter(
        F.col("timestamp").isNotNull()
    )
    snapshots = with_series_position(
        with_sized_block(
            deduplicate_by_key(timestamped, ["id", "timestamp"], TRACKED_COLUMNS),
            timestamped,
        )
    )

    def flag_version_start(window: WindowSpec) -> dict[str, Column]:
        return {
            "starts": ~F.struct(*TRACKED_COLUMNS).eqNullSafe(
                F.lag(F.struct(*TRACKED_COLUMNS)).over(window)
            )
        }

    def get_next_version(window: WindowSpec) -> dict[str, Column]:
        return {
            "valid_to": F.lead("timestamp").over(window),
            "next_row": F.lead("row_num").over(window),
        }

    version_starts = materialize(
        with_series_windows(snapshots, flag_version_start, before=1).filter("starts")
    )
    snapshot_count = F.coalesce("next_row", F.col("series_rows") + 1) - F.col("row_num")
    return with_series_windows(version_starts, get_next_version, after=1).select(
        "id",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        *TRACKED_COLUMNS,
        snapshot_count.alias("snapshots")
    )


def product_status_history(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the ``product_status_history`` table: each product's status and name with their validity intervals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.overwrite(
        "product_status_history", build_status_history(read_snapshots(spark, data_dir))
    )


def top_twenty_spells(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each pair's streaks in the daily top ranking. Days without any snapshot do not break a streak."""
    top_pairs = top_pairs_by_notional(
        daily_snapshots(read_snapshots(spark, data_dir)), limit
    )
    streak_id = F.col("day_number") - F.row_number().over(
        Window.partitionBy("id").orderBy("partition_date")
    )
    return (
        top_pairs.join(F.broadcast(_build_calendar(top_pairs)), "partition_date")
        .withColumn("spell", streak_id)
        .groupBy("id", "spell")
        .agg(
            F.min("partition_date").alias("first_day"),
            F.max("partition_date").alias("last_day"),
            F.count("*").alias("days"),
            F.min("position").alias("best_place"),
            F.bool_or(F.col("next_day").isNull()).alias("ongoing"),
        )
        .drop("spell")
    )


def notional_weighted_index(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Compute a notional-weighted market index (base 100), rebalanced daily to the previous day's top pairs."""
    snapshots = daily_snapshots(read_snapshots(spark, data_dir))
    traded = snapshots.filter((F.col("price") > 0) & (F.col("volume_30d") > 0))
    calendar = _build_calendar(traded)
    constituents = (
        top_pairs_by_notional(traded, limit)
        .join(F.broadcast(calendar), "partition_date")
        .select(
            "id",
            F.col("next_day").alias("partition_date"),
            F.struct("price", "notional").alias("bought"),
        )
    )
    weighted_growth = F.sum(
        F.col("price") / F.col("bought.price") * F.col("bought.notional")
    )
    daily_growth = (
        traded.join(constituents, ["id", "partition_date"])
        .groupBy("partition_date")
        .agg(
            F.count("*").alias("members"),
            F.try_divide(weighted_growth, F.sum("bought.notional")).alias("growth"),
        )
    )
    return (
        calendar.select("partition_date")
        .join(daily_growth, "partition_date", "left")
        .fillna({"members": 0, "growth": 1.0})
        .withColumn("index_level", 100 * F.product("growth").over(_calendar_window()))
    )


def _calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use it only on tables with one row per day."""
    return Window.orderBy("partition_date")


def _build_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot day, with its ``day_number`` and ``next_day``."""
    return (
        snapshots.select("partition_date")
        .distinct()
        .withColumn("day_number", F.row_number().over(_calendar_window()))
        .withColumn("next_day", F.lead("partition_date").over(_calendar_window()))
    )
