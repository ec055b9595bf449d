"""Transform job that builds three metric tables from a single read of the candle history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK, BETA_WINDOW, VOLATILITY_WINDOW
from tickweave.metrics.beta import BETA_METRICS, MARKET, OWN, with_beta
from tickweave.metrics.price_index import PRICE_INDICES, with_price_index
from tickweave.metrics.volatility import (
    VOLATILITY_COLUMNS,
    VOLATILITY_METRICS,
    windowed_column_names,
    with_volatility,
)
from tickweave.operators.blocks import BLOCK, repartition_by_block
from tickweave.prices.candles import CANDLE_KEY, distribute_latest_candles
from tickweave.progress import preview_rows
from tickweave.session import cached_in_place, session_settings, table_settings
from tickweave.sources.files import stash
from tickweave.sources.inputs import read_history
from tickweave.sources.warehouse import Warehouse

PREVIEW_ROWS = 5

# Avoid a shuffle when joining on block and timestamp if the inputs are already co-partitioned by block.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class MetricSettings:
    """Rolling window sizes (in candles) and the benchmark pair."""

    volatility_window: int = VOLATILITY_WINDOW
    beta_window: int = BETA_WINDOW
    benchmark: str = BENCHMARK


DEFAULT_METRICS = MetricSettings()


def compute_all_metrics(
    history_df: DataFrame, settings: MetricSettings = DEFAULT_METRICS
) -> DataFrame:
    """Compute all metrics per candle into a scratch table. Only ``in_beta`` rows have returns and beta."""
    spark = history_df.sparkSession
    table_cols = _metric_columns_by_table(settings)
    partitioned_df, num_partitions = distribute_latest_candles(
        history_df.filter(F.col("id").isNotNull()), "partition_date"
    )
    # Cache the candles partitioned by time block so the windows and the final join reuse that partitioning.
    with (
        table_settings(spark),
        session_settings(spark, _JOIN_IN_PLACE),
        cached_in_place(
            partitioned_df.drop("ingestion_timestamp"), num_partitions
        ) as candles,
    ):
        price_metrics_df = with_price_index(
            with_volatility(candles, settings.volatility_window)
        )
        beta_df = with_beta(
            candles.drop("partition_date"), settings.beta_window, settings.benchmark
        ).drop("close")
        joined_df = price_metrics_df.join(
            repartition_by_block(beta_df).withColumn("in_beta", F.lit(True)),
            ["id", BLOCK, "timestamp"],
            "left",
        )
        metric_cols = (
            *table_cols[PRICE_INDICES],
            *table_cols[VOLATILITY_METRICS],
            "in_beta",
            *table_cols[BETA_METRICS],
        )
        return stash(
            joined_df.fillna({"in_beta": False}).select(
                *CANDLE_KEY, "close", *metric_cols, "partition_date"
            )
        )


def build_metric_tables(
    metrics: DataFrame,
    warehouse: Warehouse | None,
    settings: MetricSettings = DEFAULT_METRICS,
    preview: bool = True,
) -> dict[str, DataFrame]:
    """Split the output of :func:`compute_all_metrics` into three tables keyed by name, optionally previewing each.

    If a warehouse is given, its tables are overwritten; otherwise nothing is written.
    """
    sources = {
        PRICE_INDICES: metrics,
        VOLATILITY_METRICS: metrics,
        BETA_METRICS: metrics.filter("in_beta"),
    }
    tables = {
        name: sources[name].select(*CANDLE_KEY, "close", *metric_cols, "partition_date")
        for name, metric_cols in _metric_columns_by_table(settings).items()
    }
    if warehouse:
        tables = warehouse.overwrite_all(tables)
    if preview:
        for name, df in tables.items():
            preview_rows(f"Preview of {name}", df.limit(PREVIEW_ROWS))
    return tables


def _metric_columns_by_table(settings: MetricSettings) -> dict[str, list[str]]:
    return {
        PRICE_INDICES: ["price_index"],
        VOLATILITY_METRICS: windowed_column_names(
            VOLATILITY_COLUMNS, settings.volatility_window
        ),
        BETA_METRICS: [
            OWN,
            MARKET,
            *windowed_column_names(["beta"], settings.beta_window),
        ],
    }


def transform_all_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MetricSettings = DEFAULT_METRICS,
    write: bool = True,
    preview: bool = True,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return all metrics per candle and, if ``write`` is set, overwrite the price index, volatility and beta tables."""
    metrics = compute_all_metrics(read_history(spark, data_dir), settings)
    build_metric_tables(
        metrics,
        (warehouse or Warehouse.scratch(spark)) if write else None,
        settings,
        preview,
    )
    return metrics.drop("partition_date")
