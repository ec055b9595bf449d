"""Price indices: every pair rebased to 100 at its first candle, so that pairs can be compared on one chart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.series import propagate_across_blocks
from tickweave.prices.candles import candle_series
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse

PRICE_INDICES = "price_indices"


def rebase_price(close: Column | str, base: Column | str) -> Column:
    """Rebase ``close`` so that ``base`` equals 100. Return null if the base is null or zero."""
    return F.try_divide(close, base) * 100


def with_first_close(candles: DataFrame) -> DataFrame:
    """Add ``first_close``, the close of the pair's earliest candle, even if that close is null."""
    return propagate_across_blocks(
        candles,
        {"opening": F.min_by("close", "timestamp")},
        lambda window_spec: {"first_close": F.first("opening").over(window_spec)},
    )


def with_price_index(candles: DataFrame) -> DataFrame:
    """Add ``price_index`` to deduplicated candles."""
    return (
        with_first_close(candles)
        .withColumn("price_index", rebase_price("close", "first_close"))
        .drop("first_close")
    )


def price_index_table(candles: DataFrame) -> DataFrame:
    """Build the rows of the ``price_indices`` table."""
    return with_price_index(candles).select(
        "id", "timestamp", "close", "price_index", "partition_date"
    )


def price_indices(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the ``price_indices`` table with each close as a percentage of its pair's first close."""
    warehouse = warehouse or Warehouse.scratch(spark)
    candles = candle_series(read_history(spark, data_dir), "partition_date")
    return warehouse.overwrite(PRICE_INDICES, price_index_table(candles))
