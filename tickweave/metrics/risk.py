"""Risk metrics per pair: volatility, tail losses and maximum drawdown."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.statistics import sample_stddev
from tickweave.metrics.returns import with_previous_close
from tickweave.operators.blocks import block_window
from tickweave.operators.series import propagate_across_blocks
from tickweave.prices.candles import priced_series
from tickweave.prices.daily import MIN_DAYS, daily_returns
from tickweave.sources.inputs import read_history

TRADING_DAYS = 365
TAIL_ONE_IN = 20
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_risk_profile(returns: DataFrame) -> DataFrame:
    """Compute each pair's annualised volatility and Sharpe ratio, and its daily 95% VaR and expected shortfall."""
    rank_window = Window.partitionBy("id").orderBy("daily_return")
    tail_days = F.ceil(F.count("*").over(Window.partitionBy("id")) / TAIL_ONE_IN)
    volatility = sample_stddev("daily_return") * math.sqrt(TRADING_DAYS)
    return (
        returns.withColumn(
            "tail",
            F.when(
                F.row_number().over(rank_window) <= tail_days, F.col("daily_return")
            ),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("days"),
            volatility.alias("annual_volatility"),
            F.try_divide(TRADING_DAYS * F.avg("daily_return"), volatility).alias(
                "sharpe_ratio"
            ),
            F.max("tail").alias("value_at_risk"),
            F.least(F.avg("tail"), F.max("tail")).alias("expected_shortfall"),
        )
        .filter(F.col("days") >= MIN_DAYS)
    )


def compute_max_drawdowns(candles: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown, with its peak, trough and recovery timestamps.

    Candles with the same preceding peak form a drawdown episode, which ends at the candle that regains that peak. A
    single aggregation per episode therefore finds both the trough and the recovery.
    """
    price_point = F.struct("close", "timestamp")
    preceding_rows = (Window.unboundedPreceding, -1)
    candles_with_peak = propagate_across_blocks(
        candles,
        {"highest": F.max(price_point)},
        lambda window_spec: {
            "earlier_peak": F.max("highest").over(
                window_spec.rowsBetween(*preceding_rows)
            )
        },
    )
    running_peak = F.greatest(
        "earlier_peak",
        F.max(price_point).over(block_window().rowsBetween(*preceding_rows)),
    )
    is_below_peak = F.col("close") < F.col("peak.close")
    trough_candidate = F.struct(
        (F.col("close") / F.col("peak.close")).alias("ratio"),
        F.col("timestamp").alias("trough_time"),
    )
    episodes = (
        candles_with_peak.withColumn("peak", running_peak)
        .groupBy("id", F.col("peak.timestamp").alias("peak_time"))
        .agg(
            F.min(F.when(is_below_peak, trough_candidate)).alias("trough"),
            F.min(F.when(~is_below_peak, F.col("timestamp"))).alias("recovery_time"),
        )
    )
    drawdown = F.when(
        F.col("trough").isNotNull(), F.struct("trough.*", "peak_time", "recovery_time")
    )
    return (
        episodes.groupBy("id")
        .agg(F.min(drawdown).alias("fall"))
        .select(
            "id",
            F.zeroifnull(1 - F.col("fall.ratio")).alias("max_drawdown"),
            "fall.peak_time",
            "fall.trough_time",
            "fall.recovery_time",
        )
    )


def pair_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of risk metrics per pair: volatility, Sharpe ratio, value at risk and expected shortfall."""
    return compute_risk_profile(daily_returns(read_history(spark, data_dir)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's maximum drawdown, with its peak, trough and recovery timestamps."""
    return compute_max_drawdowns(priced_series(read_history(spark, data_dir)))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of candle-to-candle returns using mergeable sketches.

    The row with a null id is the rollup across all pairs.
    """
    simple_return = F.col("close") / F.col("prev_close") - 1
    estimates = F.percentile_approx(
        simple_return, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_previous_close(priced_series(read_history(spark, data_dir)))
        .rollup("id")
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .filter(F.col("return_count") > 0)
        .select(
            "id",
            "return_count",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )
