"""End-to-end pipelines from landed responses through topics and warehouse tables to metrics and dashboards."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.numbers import traded_value
from tickweave.functions.times import utc_date
from tickweave.jobs.setup import TABLES, import_table
from tickweave.metrics.price_index import PRICE_INDICES, price_index_table
from tickweave.metrics.transform import (
    DEFAULT_METRICS,
    MetricSettings,
    compute_all_metrics,
    build_metric_tables,
)
from tickweave.prices.candles import CANDLE_KEY, candle_series
from tickweave.prices.snapshots import with_notional_share
from tickweave.producer.backfill import backfill_candles_publish
from tickweave.producer.selection import DEFAULT_SELECTION, SelectionSettings
from tickweave.producer.snapshot import daily_snapshot_publish
from tickweave.reports.dashboards import trading_activity, year_performance
from tickweave.session import run_concurrently
from tickweave.sources.tables import HISTORICAL_DATA, INITIAL_LOAD, LOAD_ID
from tickweave.sources.topics import Topics
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.consumer import Consumer, consume
from tickweave.streaming.feeds import HISTORICAL, MARKET


def end_to_end_price_indices(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Topics | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the landed candles, consume them into the history table, and rebuild the price indices."""
    topics = topics or Topics.scratch(spark)
    warehouse = warehouse or Warehouse.scratch(spark)
    table, _ = run_concurrently(
        spark,
        lambda: import_table(warehouse, HISTORICAL_DATA, data_dir),
        lambda: backfill_candles_publish(
            spark, data_dir, topics=topics, warehouse=warehouse
        ),
    )
    history = Consumer(warehouse, HISTORICAL).run(topics.historical)
    indices = warehouse.overwrite(
        PRICE_INDICES, price_index_table(candle_series(history, "partition_date"))
    )

    consumed = table.stored().filter(F.col(LOAD_ID) != INITIAL_LOAD.id)
    backfilled = consumed.select(
        *CANDLE_KEY, F.lit(True).alias("backfilled")
    ).distinct()
    return (
        indices.drop("partition_date")
        .join(backfilled, list(CANDLE_KEY), "left")
        .fillna({"backfilled": False})
    )


def end_to_end_trading_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: SelectionSettings = DEFAULT_SELECTION,
    topics: Topics | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish each run's top products, load them into the market table, and return the latest run's notional shares."""
    topics = topics or Topics.scratch(spark)
    daily_snapshot_publish(spark, data_dir, selection=selection, topics=topics)
    market = Consumer(warehouse or Warehouse.scratch(spark), MARKET).run(topics.market)

    snapshots = market.withColumnRenamed("ingestion_timestamp", "run_time").withColumn(
        "notional", traded_value()
    )
    latest_run = snapshots.filter(
        F.col("run_time") == snapshots.agg(F.max("run_time")).scalar()
    )
    # Deduplicate, since a run that was published twice appears in the table twice.
    shares = with_notional_share(
        latest_run.select("run_time", "id", "rank", "notional").distinct(), "run_time"
    )
    days_loaded = market.groupBy("id").agg(
        F.count_distinct("partition_date").alias("days_loaded")
    )
    return shares.join(days_loaded, "id").select(*shares.columns, "days_loaded")


def end_to_end_all_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: SelectionSettings = DEFAULT_SELECTION,
    settings: MetricSettings = DEFAULT_METRICS,
    topics: Topics | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run every stage once, and summarise the two warehouse tables, three metric tables and two dashboards."""
    topics = topics or Topics.scratch(spark)
    warehouse = warehouse or Warehouse.scratch(spark)
    *tables, _, _ = run_concurrently(
        spark,
        *(partial(import_table, warehouse, spec, data_dir) for spec in TABLES),
        lambda: backfill_candles_publish(
            spark, data_dir, topics=topics, warehouse=warehouse
        ),
        lambda: daily_snapshot_publish(
            spark, data_dir, selection=selection, topics=topics
        ),
    )
    consume(warehouse, topics)

    table_dfs = {table.spec.name: table.read() for table in tables}
    metrics = build_metric_tables(
        compute_all_metrics(table_dfs["historical_data"], settings), warehouse, settings
    )
    charts = {
        "year_performance": year_performance(
            metrics[PRICE_INDICES], [settings.benchmark]
        ),
        "trading_activity": trading_activity(
            table_dfs["market_data"], selection.limit, selection.quote_currency
        ),
    }
    dashboards = warehouse.overwrite_all(charts)

    stages = {"warehouse": table_dfs, "metrics": metrics, "dashboard": dashboards}
    summaries = (
        _summarise_output(stage, name, df)
        for stage, dfs in stages.items()
        for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _summarise_output(stage: str, name: str, df: DataFrame) -> DataFrame:
    day = (
        utc_date("timestamp") if "timestamp" in df.columns else F.col("partition_date")
    )
    return df.agg(
        F.lit(stage).alias("stage"),
        F.lit(name).alias("output"),
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("pairs"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
