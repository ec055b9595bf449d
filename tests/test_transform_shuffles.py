"""Check that the transform minimizes candle shuffles regardless of benchmark density."""

from tests.support import assert_same_rows, timestamp_at, run_sql
from tests.test_plans import final_plan
from tickweave.metrics.returns import with_benchmark_return
from tickweave.metrics.sql import TRANSFORM_ALL_METRICS
from tickweave.metrics.transform import transform_all_metrics
from tickweave.operators import joins
from tickweave.operators.blocks import BLOCK
from tickweave.prices.candles import distribute_latest_candles, latest_candles
from tickweave.sources.inputs import read_history

DENSE_BENCHMARK = [
    *(
        (
            "BTC-USD",
            timestamp_at(minutes=minute),
            None if minute % 59 == 0 else float(minute % 7),
        )
        for minute in range(1000)
    ),
    *(
        (pair, timestamp_at(hours=hour), 1.0 + hour % 5)
        for pair in "AB"
        for hour in range(20)
    ),
]


def test_deduplication_and_block_partitioning_share_one_shuffle(
    spark, awkward_dir, many_partitions
):
    history = read_history(spark, awkward_dir)
    candles, _ = distribute_latest_candles(history)
    assert final_plan(candles).count("Exchange") == 1
    assert_same_rows(candles.drop(BLOCK), latest_candles(history))


def test_dense_benchmark_does_not_trigger_shuffle_by_timestamp(
    spark, inputs, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    candles = latest_candles(
        read_history(spark, inputs(historical_data=DENSE_BENCHMARK))
    )
    assert "hashpartitioning(timestamp" not in final_plan(
        with_benchmark_return(candles)
    )


def test_metrics_match_sql_with_dense_benchmark(
    spark, inputs, limit_blocks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    limit_blocks(200)
    input_dir = inputs(historical_data=DENSE_BENCHMARK)
    assert_same_rows(
        transform_all_metrics(spark, input_dir, write=False),
        run_sql(input_dir, TRANSFORM_ALL_METRICS),
    )
