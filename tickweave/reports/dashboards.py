"""Dashboards for trailing-year performance and current trading activity, and their supporting views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.defaults import (
    BENCHMARK,
    QUOTE_CURRENCY,
    TOP_PRODUCTS,
    VOLATILITY_WINDOW,
)
from tickweave.functions.statistics import sample_stddev
from tickweave.functions.times import DAY, shifted, utc_week
from tickweave.metrics.price_index import PRICE_INDICES, rebase_price
from tickweave.operators.joins import broadcast_if_small
from tickweave.operators.ranking import top_per_group
from tickweave.prices.candles import first_candle, latest_candles, priced_candles
from tickweave.prices.snapshots import (
    latest_day_snapshots,
    top_pairs_by_notional,
    with_notional_share,
)
from tickweave.sources.files import stash
from tickweave.sources.inputs import read_history, read_snapshots, table_path

YEAR_DAYS = 365


def year_performance(
    indices: DataFrame, selected: Sequence[str] = (BENCHMARK,)
) -> DataFrame:
    """Filter price indices to the trailing year and flag the selected pairs."""
    year_start = indices.agg(shifted(F.max("timestamp"), -YEAR_DAYS * DAY)).scalar()
    return _select_chart_columns(
        indices.filter(F.col("timestamp") >= year_start), selected
    )


def _select_chart_columns(indices: DataFrame, selected: Sequence[str]) -> DataFrame:
    return indices.select(
        "id",
        "timestamp",
        "price_index",
        F.col("id").isin(list(selected)).alias("selected"),
    )


def trading_activity(
    market: DataFrame, limit: int = TOP_PRODUCTS, quote_currency: str = QUOTE_CURRENCY
) -> DataFrame:
    """Return the top pairs by notional on the latest snapshot day, with each pair's share of their total."""
    top_pairs = with_notional_share(
        top_pairs_by_notional(latest_day_snapshots(market, quote_currency), limit),
        "partition_date",
    )
    return top_pairs.select(
        "partition_date", "id", "position", "volume_30d", "price", "notional", "share"
    )


def last_year_indices(history: DataFrame) -> DataFrame:
    """Compute price indices for the year ending at the latest candle. Older rows are only scanned for base prices."""
    last_time = F.max(F.unix_micros("timestamp")).alias("last_time")
    base_prices = stash(
        history.groupBy("id").agg(first_candle()["close"].alias("base"), last_time)
    )
    pair_count, end_micros = base_prices.agg(F.count("*"), F.max("last_time")).first()
    last_year = history.filter(
        F.col("timestamp")
        >= shifted(F.timestamp_micros(F.lit(end_micros or 0)), -YEAR_DAYS * DAY)
    )
    candles_with_base = latest_candles(last_year).join(
        broadcast_if_small(base_prices, pair_count), "id"
    )
    return candles_with_base.withColumn("price_index", rebase_price("close", "base"))


def dashboard_year_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    selected: Sequence[str] = (BENCHMARK,),
    stored: bool = False,
) -> DataFrame:
    """Return every pair's price index for the trailing year, with the pairs to plot flagged as selected.

    If ``stored`` is true, read the ``price_indices`` table in ``data_dir`` instead of computing it from the history.
    """
    if stored:
        indices = spark.read.parquet(table_path(spark, data_dir, PRICE_INDICES))
        return year_performance(indices, selected)
    return _select_chart_columns(
        last_year_indices(read_history(spark, data_dir)), selected
    )


def dashboard_trading_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = TOP_PRODUCTS,
    quote_currency: str = QUOTE_CURRENCY,
) -> DataFrame:
    """Return the activity chart data: the latest day's top pairs by notional and their shares."""
    return trading_activity(read_snapshots(spark, data_dir), limit, quote_currency)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each pair's price index to the first, last, lowest and highest point of each week."""
    point = F.struct("timestamp", "close")
    weekly_points = (
        priced_candles(read_history(spark, data_dir))
        .groupBy("id", utc_week("timestamp").alias("week_start"))
        .agg(
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            F.min_by(point, F.struct("close", "timestamp")).alias("lowest"),
            F.min_by(point, F.struct(-F.col("close"), "timestamp")).alias("highest"),
        )
    )
    return (
        weekly_points.withColumn("base", F.min("first").over(Window.partitionBy("id")))
        .withColumn(
            "point",
            F.explode(F.array_distinct(F.array("first", "last", "lowest", "highest"))),
        )
        .select(
            "id",
            "point.timestamp",
            "week_start",
            rebase_price("point.close", "base.close").alias("price_index"),
        )
    )


def pair_screener(
    spark: SparkSession, data_dir: str, *, window: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Return one row per currently listed USD pair with its notional, latest price index and latest volatility."""
    candles = latest_candles(read_history(spark, data_dir))
    base_prices = candles.groupBy("id").agg(
        F.min_by("close", "timestamp").alias("base")
    )
    latest_metrics = (
        top_per_group(candles, ["id"], [F.desc("timestamp")], window + 1, "recency")
        .groupBy("id")
        .agg(
            F.max("timestamp").alias("candle_time"),
            F.max_by("close", "timestamp").alias("close"),
            sample_stddev("close").alias("volatility"),
        )
    )
    return (
        latest_day_snapshots(read_snapshots(spark, data_dir))
        .join(latest_metrics.join(base_prices, "id"), "id", "left")
        .select(
            "id",
            "notional",
            "candle_time",
            rebase_price("close", "base").alias("price_index"),
            F.col("volatility").alias(f"volatility_{window}d"),
        )
    )
