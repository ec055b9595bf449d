"""Momentum backtest: returns of portfolios formed from recent winners and losers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.times import utc_week
from tickweave.operators.ranking import with_global_row_numbers
from tickweave.prices.candles import last_candle, filter_priced_deliveries
from tickweave.sources.files import stash
from tickweave.sources.inputs import read_history


def compute_momentum_signals(history: DataFrame, lookback_weeks: int) -> DataFrame:
    """Compute each pair's momentum ``signal`` as of the start of each week, and its ``growth`` during that week."""
    by_pair_and_week = filter_priced_deliveries(history).groupBy(
        "id", utc_week("timestamp").alias("week")
    )
    closes = stash(by_pair_and_week.agg(last_candle()["close"].alias("close")))

    def close_at_offset(weeks: int) -> Column:
        pair_window = Window.partitionBy("id").orderBy(F.unix_date("week"))
        return F.max("close").over(pair_window.rangeBetween(7 * weeks, 7 * weeks))

    signals = closes.select(
        "id",
        F.date_add("week", 7).alias("week_start"),
        (F.col("close") / close_at_offset(-lookback_weeks)).alias("signal"),
        F.coalesce(close_at_offset(1) / F.col("close"), F.lit(1.0)).alias("growth"),
    )
    return signals.filter(
        F.col("signal").isNotNull()
        & (F.col("week_start") <= closes.agg(F.max("week")).scalar())
    )


def backtest_momentum_portfolios(
    spark: SparkSession, data_dir: str, *, portfolios: int = 5, lookback_weeks: int = 4
) -> DataFrame:
    """Rank pairs weekly into equal-sized portfolios by trailing return, and compute each equity curve (base 100).

    Portfolio 1 holds the pairs with the highest momentum. Assignments use only closes from before the week, avoiding
    look-ahead bias. A pair with no close during the week has a zero return. Fees are not modeled.
    """
    signals = stash(
        compute_momentum_signals(read_history(spark, data_dir), lookback_weeks)
    )
    ranked = with_global_row_numbers(
        signals, ["week_start", F.desc("signal"), "id"], {"place": ["week_start"]}
    )
    weekly_pair_counts = signals.groupBy("week_start").agg(F.count("*").alias("pairs"))
    portfolio = 1 + F.call_function(
        "div", portfolios * (F.col("place") - 1), F.col("pairs")
    )
    return (
        ranked.join(F.broadcast(weekly_pair_counts), "week_start")
        .groupBy("week_start", portfolio.cast("int").alias("portfolio"))
        .agg(F.count("*").alias("members"), F.avg("growth").alias("growth"))
        .withColumn(
            "equity",
            100
            * F.product("growth").over(
                Window.partitionBy("portfolio").orderBy("week_start")
            ),
        )
    )
