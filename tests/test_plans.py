"""Query plan checks for scalability: pruned scans, shuffle reuse, size-limited broadcasts and no hot-key skew."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_dir,
    collect_rows,
    run_sql,
)
from tickweave.catalog import QUERIES
from tickweave.defaults import GRANULARITIES
from tickweave.metrics import transform
from tickweave.metrics.beta import beta_table
from tickweave.metrics.price_index import price_index_table
from tickweave.metrics.sql import BETA_METRICS, TRANSFORM_ALL_METRICS
from tickweave.metrics.volatility import volatility_table, with_calendar_volatility
from tickweave.operators import blocks, joins
from tickweave.operators.series import asof_join
from tickweave.plans.requests import plan_repairs
from tickweave.prices.candles import candle_series, latest_candles
from tickweave.prices.resample import resample
from tickweave.reports.dashboards import last_year_indices
from tickweave.reports.listings import build_status_history
from tickweave.session import session_settings
from tickweave.sources.inputs import read_history, read_input
from tickweave.streaming.feeds import filter_valid_messages, decode_candles


def final_plan(rows) -> str:
    """Execute ``rows`` and return its final physical plan, after adaptive query execution (AQE)."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(params=[blocks.BLOCK_ROWS, 10], ids=["calendar blocks", "sized blocks"])
def candles(request, spark, limit_blocks):
    limit_blocks(request.param)
    return candle_series(read_history(spark, data_dir("sf0.001")), "partition_date")


@pytest.mark.parametrize("table", [price_index_table, volatility_table])
def test_history_is_scanned_once_without_python_udfs(candles, table):
    plan = final_plan(table(candles))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_deduplication_uses_partial_aggregation_before_first_shuffle(spark):
    candles = latest_candles(read_history(spark, data_dir("sf0.001")))
    assert "partial_max" in final_plan(candles).rpartition("Exchange")[2]


def test_beta_scans_history_once_and_uses_broadcast_join(candles):
    plan = final_plan(beta_table(candles))
    assert plan.count("FileScan") == 1
    assert "BroadcastHashJoin" in plan


def test_beta_join_does_not_reshuffle_cached_candles(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(transform, "stash", final_plan)
    plan = transform.compute_all_metrics(read_history(spark, data_dir("sf0.001")))
    plan_above_cache = plan.partition("InMemoryRelation")[0]
    assert re.search(
        r"SortMergeJoin \[id#\d+, _block#\w+, timestamp#\d+\].*LeftOuter",
        plan_above_cache,
    )
    assert "Exchange" not in plan_above_cache


def test_large_benchmark_is_not_broadcast(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    betas = beta_table(
        latest_candles(read_history(spark, awkward_dir), "partition_date")
    )
    assert "Broadcast" not in final_plan(betas)
    assert_same_rows(betas, run_sql(awkward_dir, BETA_METRICS))


def test_metrics_do_not_depend_on_aqe_or_ansi_mode(spark, awkward_dir):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "false"},
    ):
        metrics = QUERIES["transform_all_metrics"](spark, awkward_dir, write=False)
        assert_same_rows(metrics, run_sql(awkward_dir, TRANSFORM_ALL_METRICS))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = final_plan(QUERIES["candle_gap_report"](spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(close", plan)
    assert "ReadSchema: struct<id:string,timestamp:timestamp,close:double>" in plan


def test_last_year_filter_is_pushed_down_to_scan(spark):
    history = read_history(spark, data_dir("sf0.001"))
    for df in (last_year_indices(history), plan_repairs(history)):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            (scan,) = re.findall("FileScan.*historical_data.*", final_plan(df))
        assert "GreaterThanOrEqual(timestamp,2024-02" in scan


def test_dashboard_from_stored_indices_matches_recomputed_result(
    spark, awkward_dir, warehouse
):
    dashboard = QUERIES["dashboard_year_performance"]
    QUERIES["price_indices"](spark, awkward_dir, warehouse=warehouse)
    assert_same_rows(
        dashboard(spark, warehouse.folder, stored=True), dashboard(spark, awkward_dir)
    )


def test_asof_join_distributes_dense_hour_across_partitions(
    spark, many_partitions, limit_blocks
):
    limit_blocks(100)
    dense_df = spark.range(3000).select(
        F.lit("A").alias("id"), F.timestamp_seconds("id").alias("timestamp")
    )
    joined = asof_join(
        dense_df.withColumnRenamed("timestamp", "asked"), dense_df, "asked", 60
    )
    partition_ids = (
        joined.where("match.timestamp = asked")
        .select(F.spark_partition_id())
        .toArrow()[0]
        .to_pandas()
    )
    assert len(partition_ids) == 3000
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_status_history_distributes_dense_hour_across_partitions(
    spark, many_partitions, limit_blocks
):
    limit_blocks(100)
    dense_df = spark.range(3000).selectExpr(
        "'A' AS id",
        "timestamp_seconds(id) AS ingestion_timestamp",
        "string(id % 2) AS status",
        "'A' AS display_name",
    )
    partition_ids = (
        build_status_history(dense_df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
    )
    assert len(partition_ids) == 3000
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_resample_uses_partial_aggregation_before_first_shuffle(spark):
    dense_df = spark.range(3000).selectExpr(
        "'A' AS id", "timestamp_millis(id) AS timestamp", "id AS close"
    )
    resampled = resample(dense_df, *GRANULARITIES)
    assert "partial_max_by" in final_plan(resampled).rpartition("Exchange")[2]
    assert collect_rows(resampled, "close", "candles") == [(2999, 3000)] * len(
        GRANULARITIES
    )


def test_filters_do_not_repeat_json_parsing(spark):
    decoded = decode_candles(read_input(spark, data_dir("sf0.001"), "candle_messages"))
    assert (
        final_plan(filter_valid_messages(decoded).where(F.col("close") > 0)).count(
            "from_json(StructField"
        )
        == 1
    )


@pytest.mark.parametrize(
    "table", [price_index_table, volatility_table, beta_table, with_calendar_volatility]
)
def test_hot_key_is_distributed_across_partitions(
    spark, inputs, many_partitions, table
):
    input_dir = inputs(
        historical_data=[
            ("BTC-USD", timestamp_at(hours=hour), 1.0 + hour % 7)
            for hour in range(20_000)
        ]
    )
    result = table(latest_candles(read_history(spark, input_dir), "partition_date"))
    partition_ids = (
        result.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert partition_ids.value_counts(normalize=True).max() < 1 / 3


def test_blocks_are_split_by_deduplicated_row_count(spark, inputs, limit_blocks):
    limit_blocks(500)
    dense_rows = [("DENSE", timestamp_at(milliseconds=i), 1.0) for i in range(20_000)]
    dense_rows += [("DENSE", timestamp_at(hours=hour), 1.0) for hour in range(1, 300)]
    duplicate_rows = [
        ("COPIES", timestamp_at(hours=i % 10), 1.0) for i in range(20_000)
    ]
    history = read_history(spark, inputs(historical_data=dense_rows + duplicate_rows))
    block_sizes = candle_series(history).groupBy("id", blocks.BLOCK).count()
    assert collect_rows(block_sizes.where("id = 'COPIES'"), "count") == [(10,)]
    assert max(collect_rows(block_sizes, "count")) < (750,)


@pytest.mark.parametrize(
    "name",
    [
        "transform_all_metrics",
        "rolling_mean_price",
        "price_spike_report",
        "max_drawdown",
        "exponential_moving_averages",
        "volatility_calendar_windows",
        "beta_calendar_windows",
        "incremental_metrics_refresh",
        "snapshot_price_vs_candle",
        "product_status_history",
        "stream_volatility",
    ],
)
def test_results_do_not_depend_on_block_boundaries(
    spark, awkward_dir, limit_blocks, name
):
    calendar_block_result = QUERIES[name](spark, awkward_dir).toArrow()
    limit_blocks(4)
    assert_same_rows(QUERIES[name](spark, awkward_dir), calendar_block_result)
