"""Technical indicators: moving average crossovers, exponential moving averages (EMA) and relative strength (RSI)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.smoothing import (
    pack_blocks,
    with_exponential_averages,
    with_exponential_smoothing,
)
from tickweave.prices.candles import distribute_latest_candles, filter_priced_deliveries
from tickweave.prices.daily import daily_closes, daily_window
from tickweave.sources.inputs import read_history

# Treat two means as equal when their ratio is within these bounds, so floating-point noise cannot trigger a signal.
EQUALITY_TOLERANCE_BAND = (0.999999999, 1.000000001)


def moving_average_crossovers(
    spark: SparkSession, data_dir: str, *, fast: int = 7, slow: int = 30
) -> DataFrame:
    """Return the days on which a pair's moving averages over the last ``fast`` and ``slow`` daily closes cross."""
    ratio = F.col("fast_mean") / F.col("slow_mean")
    return (
        daily_closes(read_history(spark, data_dir))
        .withColumns(
            {
                "closes": F.row_number().over(daily_window()),
                "fast_mean": F.avg("close").over(
                    daily_window().rowsBetween(1 - fast, 0)
                ),
                "slow_mean": F.avg("close").over(
                    daily_window().rowsBetween(1 - slow, 0)
                ),
            }
        )
        .withColumn(
            "side",
            F.when(ratio < EQUALITY_TOLERANCE_BAND[0], "below").when(
                ratio > EQUALITY_TOLERANCE_BAND[1], "above"
            ),
        )
        .filter((F.col("closes") >= slow) & F.col("side").isNotNull())
        .withColumn("crossed", F.col("side") != F.lag("side").over(daily_window()))
        .filter("crossed")
        .select("id", "day", "side", "fast_mean", "slow_mean")
    )


def exponential_moving_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute fast and slow EMAs of each pair's closes, their ratio, and the signal line (an EMA of the ratio)."""
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"
    candles, _ = distribute_latest_candles(
        filter_priced_deliveries(read_history(spark, data_dir)).filter(
            F.col("id").isNotNull()
        )
    )
    blocks = pack_blocks(candles, "close")
    ema_df = with_exponential_averages(
        blocks, "close", {fast_col: 2 / (fast + 1), slow_col: 2 / (slow + 1)}
    )
    trend_df = ema_df.withColumn(
        "trend_ratio",
        F.zip_with(fast_col, slow_col, lambda fast_ema, slow_ema: fast_ema / slow_ema),
    )
    signal_df = with_exponential_averages(
        trend_df.drop("close"), "trend_ratio", {"signal_line": 2 / (signal + 1)}
    )
    return signal_df.select(
        "id",
        F.inline(
            F.arrays_zip("timestamp", fast_col, slow_col, "trend_ratio", "signal_line")
        ),
    )


def relative_strength_index(
    spark: SparkSession, data_dir: str, *, period: int = 14
) -> DataFrame:
    """Compute Wilder's RSI per pair: smoothed daily gains as a percentage (0 to 100) of smoothed gains plus losses."""
    change = F.col("close") - F.lag("close").over(daily_window())
    daily_gain_loss = F.struct(
        "day",
        F.greatest("change", F.lit(0.0)).alias("gain"),
        F.greatest(-F.col("change"), F.lit(0.0)).alias("loss"),
    )
    series = (
        daily_closes(read_history(spark, data_dir))
        .withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(daily_gain_loss)).alias("moves"))
        .filter(F.size("moves") >= period)
    )
    input_cols = {"day": F.slice("moves.day", period, F.size("moves"))}
    smoothing_specs = {}
    for field in ("gain", "loss"):
        values = F.col("moves")[field]
        seed = (
            F.aggregate(F.slice(values, 1, period), F.lit(0.0), lambda acc, x: acc + x)
            / period
        )
        input_cols[field] = F.array_prepend(
            F.slice(values, period + 1, F.size("moves")), seed
        )
        input_cols[f"avg_{field}"] = seed
        smoothing_specs[f"avg_{field}"] = (field, 1 / period)
    return (
        with_exponential_smoothing(
            series.withColumns(input_cols).drop("moves"), smoothing_specs
        )
        .select("id", F.inline(F.arrays_zip("day", *smoothing_specs)))
        .withColumn(
            "rsi", F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss")) * 100
        )
    )
