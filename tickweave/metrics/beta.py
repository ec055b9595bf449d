"""Beta and correlation of each pair against the benchmark.

Beta is the covariance of pair and benchmark returns divided by the variance of benchmark returns. It is null, not
zero, when either series has zero variance. Benchmark columns are named ``btc_*`` regardless of the pair chosen.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK, BETA_WINDOW, HORIZONS
from tickweave.functions.statistics import beta, correlation
from tickweave.functions.times import DAY
from tickweave.metrics.returns import with_benchmark_return
from tickweave.operators.blocks import BLOCK
from tickweave.operators.moments import Moments
from tickweave.operators.trailing import (
    TrailingMetric,
    over_trailing_days,
    over_trailing_rows,
)
from tickweave.prices.candles import candle_series
from tickweave.prices.daily import (
    MIN_DAYS,
    benchmark_daily_returns,
    daily_returns,
    daily_returns_with_benchmark,
)
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse

BETA_METRICS = "beta_metrics"
OWN, MARKET = "daily_return", "btc_return"


def with_beta(
    candles: DataFrame, window: int = BETA_WINDOW, benchmark: str = BENCHMARK
) -> DataFrame:
    """Add pair and benchmark returns, and rolling beta over the current and ``window`` preceding rows.

    Candles without a matching benchmark return are dropped.
    """
    returns = with_benchmark_return(candles, benchmark)
    return over_trailing_rows(
        returns,
        {f"beta_{window}d": TrailingMetric(Moments.beta, (OWN, MARKET), window)},
    )


def beta_table(
    candles: DataFrame, window: int = BETA_WINDOW, benchmark: str = BENCHMARK
) -> DataFrame:
    """Build the ``beta_metrics`` rows, with beta over the current and ``window`` preceding matched returns."""
    beta_df = with_beta(candles, window, benchmark)
    return beta_df.select(
        "id", "timestamp", "close", OWN, MARKET, f"beta_{window}d", "partition_date"
    )


def beta_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = BETA_WINDOW,
    benchmark: str = BENCHMARK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the ``beta_metrics`` table with candle-to-candle returns and rolling beta against the benchmark."""
    warehouse = warehouse or Warehouse.scratch(spark)
    candles = candle_series(read_history(spark, data_dir), "partition_date")
    return warehouse.overwrite(BETA_METRICS, beta_table(candles, window, benchmark))


def rolling_benchmark_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = BETA_WINDOW,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute the components of beta: rolling correlation and standard deviations of pair and benchmark returns."""
    metrics = {
        "correlation": TrailingMetric(Moments.correlation, (OWN, MARKET), window),
        "crypto_stddev": TrailingMetric(Moments.deviation, (OWN,), window),
        "btc_stddev": TrailingMetric(Moments.deviation, (MARKET,), window),
    }
    returns = _matched_returns(read_history(spark, data_dir), benchmark)
    return over_trailing_rows(returns, metrics).drop(BLOCK, OWN, MARKET)


def beta_calendar_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = HORIZONS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute daily, weekly and monthly beta over time-based windows, regardless of candle count."""
    metrics = {
        f"beta_{days}d": TrailingMetric(Moments.beta, (OWN, MARKET), days)
        for days in horizons
    }
    history = read_history(spark, data_dir)
    return over_trailing_days(
        _matched_returns(history, benchmark), metrics, history
    ).drop(OWN, MARKET)


def _matched_returns(history: DataFrame, benchmark: str) -> DataFrame:
    return with_benchmark_return(candle_series(history), benchmark).select(
        "id", BLOCK, "timestamp", OWN, MARKET
    )


def beta_on_daily_closes(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = BETA_WINDOW,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute beta from daily close-to-close returns over the current day and the preceding ``days`` days.

    Using daily returns makes the result comparable across candle intervals.
    """
    returns = daily_returns_with_benchmark(read_history(spark, data_dir), benchmark)
    day_start = F.timestamp_seconds(F.unix_date("day").cast("bigint") * DAY).alias(
        "timestamp"
    )
    statistics = {"days": Moments.size, f"beta_{days}d": Moments.beta}
    metrics = {
        name: TrailingMetric(statistic, (OWN, MARKET), days)
        for name, statistic in statistics.items()
    }
    beta_df = over_trailing_days(
        returns.select("id", "day", OWN, MARKET, day_start), metrics
    )
    return beta_df.withColumn("days", F.col("days").cast("bigint")).drop("timestamp")


def benchmark_lead_lag(
    spark: SparkSession, data_dir: str, *, max_lag: int = 3, benchmark: str = BENCHMARK
) -> DataFrame:
    """Correlate each pair's daily returns with the benchmark's returns from ``lag`` days earlier.

    Beta only captures same-day moves. A pair that lags the benchmark correlates at a positive lag, and one that leads
    it at a negative lag.
    """
    history = read_history(spark, data_dir)
    lagged_benchmark_returns = (
        benchmark_daily_returns(history, benchmark)
        .withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
        .withColumn("day", F.date_add("day", "lag"))
    )
    return (
        daily_returns(history)
        .join(F.broadcast(lagged_benchmark_returns), "day")
        .groupBy("id", "lag")
        .agg(F.count("*").alias("days"), correlation(OWN, MARKET).alias("correlation"))
        .filter(F.col("days") >= MIN_DAYS)
    )


def up_down_market_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each pair's daily return statistics and beta separately for benchmark down days and all other days."""
    market_direction = F.when(F.col(MARKET) < 0, "down").otherwise("up")
    return (
        daily_returns_with_benchmark(read_history(spark, data_dir), benchmark)
        .groupBy("id", market_direction.alias("market"))
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col(OWN) > 0).alias("days_gained"),
            F.avg(OWN).alias("mean_return"),
            beta(OWN, MARKET).alias("beta"),
        )
    )
