"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import re
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tickweave.catalog import QUERIES
from tickweave.cli import build_parser
from tickweave.jobs.end_to_end import end_to_end_all_outputs
from tickweave.jobs.sql import BACKFILLED_HISTORY
from tickweave.metrics.sql import BETA_METRICS, PRICE_INDICES, VOLATILITY_METRICS
from tickweave.producer.sql import DAILY_SNAPSHOT_PUBLISH
from tickweave.reports.sql import DASHBOARD_TRADING_ACTIVITY, DASHBOARD_YEAR_PERFORMANCE


def run(spark, command):
    args = build_parser().parse_args(command.split())
    args.run(spark, args)


def over(relation, statement):
    """Rewrite a candle table query to read from ``relation``: all or part of the history plus the landed candles."""
    return f"WITH {BACKFILLED_HISTORY} SELECT * FROM ({statement.replace('historical_data', relation)})"


def test_pipeline_computes_metrics_from_landed_responses(
    spark, awkward_dir, warehouse, tmp_path
):
    warehouse_args = f"--warehouse {tmp_path}/warehouse --dataset {warehouse.dataset}"
    topic_args = f"--topics-dir {tmp_path}/topics --topic ticks"
    run(spark, f"create-tables {warehouse_args}")
    assert {table.name for table in spark.catalog.listTables(warehouse.dataset)} == {
        "market_data",
        "historical_data",
    }

    run(
        spark,
        f"produce --data-dir {awkward_dir} {topic_args} {warehouse_args} --limit 2",
    )
    run(spark, f"consume {topic_args} {warehouse_args} --all --once")
    run(spark, f"live live_products {topic_args} {warehouse_args} --once")
    run(spark, f"transform {warehouse_args}")
    run(spark, f"plan-repairs {warehouse_args} --days 7")
    chart_path = f"{tmp_path}/chart"
    run(
        spark,
        f"query dashboard_trading_activity --data-dir {warehouse.folder} --set limit=1 --output {chart_path}",
    )

    assert spark.table(warehouse.qualified("market_data")).count() == 6
    assert (
        spark.table(warehouse.qualified("live_products"))
        .groupBy()
        .sum("messages")
        .first()[0]
        == 6
    )
    assert collect_rows(warehouse.read_result("repair_requests"), "id", "chunk") == [
        ("BTC-USD", 0),
        ("NEW-USD", 0),
    ]
    assert collect_rows(spark.read.parquet(chart_path), "position", "share") == [
        (1, 1.0)
    ]
    expected = run_sql(
        awkward_dir, over("(FROM backfilled_history WHERE landed)", PRICE_INDICES)
    )
    assert_same_rows(
        warehouse.read_result("price_indices").drop("partition_date"),
        expected.drop("partition_date"),
    )


def test_end_to_end_job_populates_all_outputs(spark, awkward_dir, warehouse, topics):
    summary_df = end_to_end_all_outputs(
        spark, awkward_dir, topics=topics, warehouse=warehouse
    )
    statements = {
        "price_indices": over("backfilled_history", PRICE_INDICES),
        "volatility_metrics": over("backfilled_history", VOLATILITY_METRICS),
        "beta_metrics": over("backfilled_history", BETA_METRICS),
        "year_performance": over("backfilled_history", DASHBOARD_YEAR_PERFORMANCE),
        "historical_data": over(
            "backfilled_history",
            "SELECT id, timestamp, ingestion_timestamp FROM historical_data",
        ),
        "market_data": f"SELECT id FROM market_data UNION ALL SELECT message_key FROM ({DAILY_SNAPSHOT_PUBLISH})",
        "trading_activity": DASHBOARD_TRADING_ACTIVITY,
    }
    expected = {
        name: run_sql(awkward_dir, statement) for name, statement in statements.items()
    }
    assert dict(collect_rows(summary_df, "output", "row_count")) == {
        name: table.num_rows for name, table in expected.items()
    }
    for name, table in expected.items():
        columns = [
            column for column in table.column_names if column != "partition_date"
        ]
        assert_same_rows(
            spark.table(warehouse.qualified(name)).select(columns),
            table.select(columns),
        )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert set(re.findall(r"\[`(\w+)`\]", query_docs)) == set(QUERIES)


@pytest.mark.parametrize(
    "command", ["", "consume --warehouse w", "query nothing --data-dir d", "transform"]
)
def test_rejects_incomplete_or_invalid_commands(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
