"""Price volatility over row-based and time-based rolling windows.

In both cases column names are suffixed with the window size, as in ``volatility_7d``. A row-based window of 7 covers
the current candle and the seven preceding ones, which spans a week only for daily candles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickweave.defaults import HORIZONS, VOLATILITY_WINDOW
from tickweave.functions.numbers import relative_change
from tickweave.functions.times import utc_date
from tickweave.operators.moments import Moments
from tickweave.operators.series import with_series_windows, with_series_position
from tickweave.operators.trailing import TrailingMetric, over_trailing_days
from tickweave.prices.candles import candle_series, latest_candles
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse

VOLATILITY_METRICS = "volatility_metrics"
VOLATILITY_COLUMNS = ("volatility", "coefficient_variation", "price_range")


def windowed_column_names(metric_names: Sequence[str], *windows: int) -> list[str]:
    """Return a column name for each combination of metric and window size."""
    return [f"{name}_{window}d" for name in metric_names for window in windows]


def with_volatility(
    candles: DataFrame, window: int = VOLATILITY_WINDOW, changed: str | None = None
) -> DataFrame:
    """Add the rolling mean, min, max, standard deviation, coefficient of variation and percent range of ``close``.

    If ``changed`` names a boolean column, also add ``affected``: true when the window frame contains a changed candle.
    """
    mean_col, min_col, max_col = windowed_column_names(
        ["avg_price", "min_price", "max_price"], window
    )
    stddev_col, cv_col, range_col = windowed_column_names(VOLATILITY_COLUMNS, window)

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        aggs = {
            mean_col: F.avg("close"),
            min_col: F.min("close"),
            max_col: F.max("close"),
            stddev_col: F.stddev_samp("close"),
        }
        if changed:
            aggs["affected"] = F.bool_or(changed)
        return {
            name: agg.over(window_spec.rowsBetween(-window, 0))
            for name, agg in aggs.items()
        }

    return with_series_windows(
        candles, build_window_columns, before=window
    ).withColumns(
        {
            cv_col: F.try_divide(stddev_col, mean_col),
            range_col: relative_change(F.col(max_col), F.col(min_col)) * 100,
        }
    )


def with_calendar_volatility(
    candles: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the standard deviation and coefficient of variation of ``close`` over each trailing horizon, in days.

    ``history`` is the source of the candles and is used to detect skewed pairs that must be split across more tasks.
    """
    metrics = {
        f"{name}_{days}d": TrailingMetric(statistic, ("close",), days)
        for name, statistic in (
            ("volatility", Moments.deviation),
            ("coefficient_variation", Moments.variation),
        )
        for days in horizons
    }
    return over_trailing_days(candles, metrics, history)


def volatility_table(candles: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Build the rows of the ``volatility_metrics`` table."""
    metric_cols = windowed_column_names(VOLATILITY_COLUMNS, window)
    return with_volatility(candles, window).select(
        "id", "timestamp", "close", *metric_cols, "partition_date"
    )


def volatility_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = VOLATILITY_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite the ``volatility_metrics`` table with the rolling volatility of each pair's close price."""
    warehouse = warehouse or Warehouse.scratch(spark)
    candles = candle_series(read_history(spark, data_dir), "partition_date")
    return warehouse.overwrite(VOLATILITY_METRICS, volatility_table(candles, window))


def rolling_mean_price(
    spark: SparkSession, data_dir: str, *, window: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Return each pair's candles with a row number and the rolling mean, min and max close price."""
    numbered_df = with_series_position(candle_series(read_history(spark, data_dir)))
    return with_volatility(numbered_df, window).select(
        "id",
        "timestamp",
        utc_date("timestamp").alias("candle_date"),
        "row_num",
        *windowed_column_names(["avg_price", "min_price", "max_price"], window),
    )


def volatility_calendar_windows(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute daily, weekly and monthly volatility over time-based windows, regardless of candle count."""
    history = read_history(spark, data_dir)
    candles = latest_candles(history).drop("ingestion_timestamp")
    return with_calendar_volatility(candles, horizons, history).drop("close")
