"""Daily closes and returns, which make pairs with different candle granularities comparable.

Candles are aggregated by day before the shuffle. After that every pair has at most one row per day, so per-pair
windows, per-pair return arrays and the benchmark broadcast are all bounded in size by the number of days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK
from tickweave.functions.times import utc_date
from tickweave.prices.candles import last_candle, filter_priced_deliveries

# Statistics on fewer daily returns than this are too noisy to report.
MIN_DAYS = 30


def daily_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by day."""
    return Window.partitionBy("id").orderBy("day")


def daily_closes(history: DataFrame) -> DataFrame:
    """Return the last valid ``close`` for each pair and UTC ``day``."""
    daily_groups = filter_priced_deliveries(history).groupBy(
        "id", utc_date("timestamp").alias("day")
    )
    return daily_groups.agg(last_candle()["close"].alias("close"))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` to daily closes. It is null if the previous day has no close."""
    is_consecutive_day = F.datediff("day", F.lag("day").over(daily_window())) == 1
    simple_return = F.col("close") / F.lag("close").over(daily_window()) - 1
    return closes.withColumn("daily_return", F.when(is_consecutive_day, simple_return))


def daily_returns(history: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for each pair and day, dropping nulls."""
    return (
        with_daily_return(daily_closes(history))
        .drop("close")
        .filter(F.col("daily_return").isNotNull())
    )


def benchmark_daily_returns(
    history: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the benchmark's return per ``day``, as ``btc_return``."""
    returns = daily_returns(history.filter(F.col("id") == benchmark))
    return returns.select("day", F.col("daily_return").alias("btc_return"))


def daily_returns_with_benchmark(
    history: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Join ``daily_return`` with ``btc_return``, keeping only days on which both exist."""
    return daily_returns(history).join(
        F.broadcast(benchmark_daily_returns(history, benchmark)), "day"
    )


def pack_returns(returns: DataFrame, min_days: int, **extra_arrays: str) -> DataFrame:
    """Collect each pair with at least ``min_days`` returns into the arrays ``days`` (since the epoch) and ``returns``.

    ``extra_arrays`` maps additional array names to their source columns. All arrays are sorted by day.
    """
    source_columns = {"days": "number", "returns": "daily_return", **extra_arrays}
    return (
        returns.withColumn("number", F.unix_date("day"))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*source_columns.values()))).alias(
                "series"
            )
        )
        .filter(F.size("series") >= min_days)
        .select(
            "id",
            *(
                F.col("series")[source].alias(name)
                for name, source in source_columns.items()
            )
        )
    )
