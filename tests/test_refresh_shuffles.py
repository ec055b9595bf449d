"""Check that the initial load and incremental refresh of the metrics table each shuffle candles only once."""

import re

from tests.support import assert_same_rows, timestamp_at, list_data_files, run_sql
from tests.test_plans import final_plan
from tickweave.metrics import incremental
from tickweave.metrics.incremental import (
    CANDLE_METRICS,
    incremental_metrics_refresh,
    refresh_metrics,
)
from tickweave.metrics.sql import INCREMENTAL_METRICS_REFRESH
from tickweave.operators import blocks
from tickweave.sources import tables
from tickweave.sources.inputs import read_history
from tickweave.sources.tables import KeyedTable

OLD = [
    (pair, timestamp_at(hours=9 * i), 1.0 + i % 5, timestamp_at(days=30))
    for pair in "ABCDEFGH"
    for i in range(50)
]
NEW = [
    (pair, timestamp_at(hours=hour), 9.0, timestamp_at(days=60))
    for pair, hour in [("A", -5), ("B", 171), ("B", 324), ("C", 160)]
]


def test_initial_load_writes_metrics_without_extra_shuffle(
    spark, warehouse, inputs, many_partitions, monkeypatch
):
    plans = {}
    original_arranged = KeyedTable._arranged

    def capture_write_plan(table, *args):
        plans[table.spec] = final_plan(original_arranged(table, *args))
        return original_arranged(table, *args)

    monkeypatch.setattr(KeyedTable, "_arranged", capture_write_plan)
    refresh_metrics(warehouse, read_history(spark, inputs(historical_data=OLD)), "old")
    assert "Exchange" not in plans[CANDLE_METRICS].partition("InMemoryTableScan")[0]
    files = list_data_files(KeyedTable(warehouse, CANDLE_METRICS))
    assert len(files) == len({path.parent for path in files})


def test_incremental_refresh_deduplicates_within_blocks(
    spark, inputs, many_partitions, monkeypatch
):
    plans = []
    original_affected_metrics = incremental.affected_metrics

    def capture_metrics_plan(*args):
        plans.append(final_plan(original_affected_metrics(*args)))
        return original_affected_metrics(*args)

    monkeypatch.setattr(incremental, "affected_metrics", capture_metrics_plan)
    incremental_metrics_refresh(spark, inputs(historical_data=OLD + NEW))
    assert not re.search(r"Exchange hashpartitioning\(.*timestamp", plans[0])


def test_incremental_refresh_matches_sql_with_many_small_partitions(
    spark, inputs, many_partitions, monkeypatch
):
    monkeypatch.setattr(blocks, "TASK_ROWS", 30)
    monkeypatch.setattr(tables, "MIN_FILE_ROWS", 1)
    input_dir = inputs(historical_data=OLD + NEW)
    assert_same_rows(
        incremental_metrics_refresh(spark, input_dir),
        run_sql(input_dir, INCREMENTAL_METRICS_REFRESH),
    )
