"""Performance reports across pairs: trailing returns, excess returns and volatility rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK, TOP_PRODUCTS
from tickweave.functions.statistics import TIE_DECIMALS, has_variation
from tickweave.functions.times import DAY, shifted, utc_month
from tickweave.operators.ranking import top_per_group
from tickweave.prices.candles import (
    last_candle,
    priced_candles,
    filter_priced_deliveries,
)
from tickweave.sources.inputs import read_history

MIN_MONTHLY_CANDLES = 10


def compute_monthly_returns(history: DataFrame) -> DataFrame:
    """Compute each pair's ``monthly_return`` where it has a close in both the month and the preceding month."""
    pair_window = Window.partitionBy("id").orderBy("month")
    has_previous_month = F.lag("month").over(pair_window) == F.add_months("month", -1)
    monthly_return = F.when(
        has_previous_month, F.col("close") / F.lag("close").over(pair_window) - 1
    )
    return (
        filter_priced_deliveries(history)
        .groupBy("id", utc_month("timestamp").alias("month"))
        .agg(last_candle()["close"].alias("close"))
        .select("id", "month", monthly_return.alias("monthly_return"))
        .filter(F.col("monthly_return").isNotNull())
    )


def trailing_returns(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Compute each pair's trailing returns over ``horizons`` (in days), as of the table's latest candle."""
    deliveries = filter_priced_deliveries(read_history(spark, data_dir))
    start_closes = {
        f"return_{days}d": last_candle(
            F.col("timestamp") <= shifted("report_time", -days * DAY)
        )["close"]
        for days in horizons
    }
    return (
        deliveries.withColumn(
            "report_time", deliveries.agg(F.max("timestamp")).scalar()
        )
        .groupBy("id")
        .agg(
            last_candle()["timestamp"].alias("last_timestamp"),
            last_candle()["close"].alias("last_close"),
            *(
                (last_candle()["close"] / close - 1).alias(name)
                for name, close in start_closes.items()
            ),
        )
    )


def monthly_excess_returns(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each pair's return, the benchmark return and the excess return per calendar month."""
    history = read_history(spark, data_dir)
    benchmark_returns = compute_monthly_returns(
        history.filter(F.col("id") == benchmark)
    ).select("month", F.col("monthly_return").alias("btc_return"))
    excess_return = F.col("monthly_return") - F.col("btc_return")
    return (
        compute_monthly_returns(history)
        .join(F.broadcast(benchmark_returns), "month", "left")
        .select(
            "id",
            "month",
            "monthly_return",
            "btc_return",
            excess_return.alias("excess_return"),
        )
    )


def most_volatile_pairs(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each month's top pairs by coefficient of variation of their closes."""
    monthly_stats = (
        priced_candles(read_history(spark, data_dir))
        .groupBy(utc_month("timestamp").alias("month"), "id")
        .agg(
            F.count("*").alias("candles"),
            F.stddev_samp("close").alias("volatility"),
            (F.stddev_samp("close") / F.avg("close")).alias("coefficient_variation"),
            has_variation("close").alias("moved"),
        )
        .filter(F.col("moved") & (F.col("candles") >= MIN_MONTHLY_CANDLES))
    )
    order_by = [F.round("coefficient_variation", TIE_DECIMALS).desc(), "id"]
    top_pairs = top_per_group(monthly_stats, ["month"], order_by, limit, "place")
    return top_pairs.select(
        "month", "id", "place", "candles", "volatility", "coefficient_variation"
    )
