"""Simple returns between consecutive candles, regardless of the time gap between them."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK
from tickweave.functions.numbers import relative_change
from tickweave.functions.times import seconds_between
from tickweave.operators.joins import broadcast_if_small, fits_broadcast
from tickweave.operators.series import with_series_windows
from tickweave.prices.candles import candle_series
from tickweave.session import materialize
from tickweave.sources.inputs import read_history


def with_previous_close(candles: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``prev_timestamp``, dropping candles whose previous close is missing or null."""

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            f"prev_{name}": F.lag(name).over(window_spec)
            for name in ("close", "timestamp")
        }

    return with_series_windows(candles, build_lag_columns, before=1).filter(
        F.col("prev_close").isNotNull()
    )


def with_return(candles: DataFrame, output_col: str) -> DataFrame:
    """Apply :func:`with_previous_close` and add the return as ``output_col`` (null if the previous close is zero)."""
    return with_previous_close(candles).withColumn(
        output_col, relative_change(F.col("close"), F.col("prev_close"))
    )


def with_benchmark_return(candles: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Add the pair's ``daily_return`` and the benchmark's ``btc_return``, keeping only timestamps present in both."""
    pair_returns = with_return(candles, "daily_return").drop(
        "prev_close", "prev_timestamp"
    )
    benchmark_candles = materialize(candles.filter(F.col("id") == benchmark))
    benchmark_returns = with_return(benchmark_candles, "btc_return").select(
        "timestamp", "btc_return"
    )
    if fits_broadcast(benchmark_candles.count()):
        return pair_returns.join(F.broadcast(benchmark_returns), "timestamp")
    # The benchmark is too large to broadcast in full. Its own rows need no lookup, so restrict the lookup table to
    # timestamps shared with other pairs.
    is_benchmark = F.col("id") == benchmark
    pair_timestamps = candles.filter(~is_benchmark).select("timestamp").distinct()
    lookup_df = materialize(
        benchmark_returns.join(pair_timestamps, "timestamp", "left_semi").withColumn(
            "_matched", F.lit(True)
        )
    )
    return (
        pair_returns.join(
            broadcast_if_small(lookup_df, lookup_df.count()), "timestamp", "left"
        )
        .filter(is_benchmark | F.col("_matched"))
        .withColumn(
            "btc_return",
            F.when(is_benchmark, F.col("daily_return")).otherwise(F.col("btc_return")),
        )
        .drop("_matched")
    )


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's simple return and the seconds elapsed since the pair's previous candle."""
    return with_return(
        candle_series(read_history(spark, data_dir)), "simple_return"
    ).select(
        "id",
        "timestamp",
        "close",
        "prev_close",
        "simple_return",
        seconds_between("prev_timestamp", "timestamp").alias("elapsed_seconds"),
    )
