"""Tests for resampling with bounded partition sizes."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, run_sql
from tickweave.operators import blocks
from tickweave.prices.resample import resample_closes
from tickweave.prices.sql import RESAMPLE_CLOSES


@pytest.mark.parametrize("pairs", [10, 60])
def test_partition_size_stays_bounded_as_history_grows(
    spark, inputs, monkeypatch, pairs
):
    monkeypatch.setattr(blocks, "TASK_ROWS", 200)
    rows = [
        (f"P{pair}", timestamp_at(days=day), 1.0 + day)
        for pair in range(pairs)
        for day in range(100)
    ]
    minute_closes = resample_closes(spark, inputs(historical_data=rows)).where(
        "granularity = 'ONE_MINUTE'"
    )
    partition_ids = (
        minute_closes.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
    )
    assert len(partition_ids) == len(rows)
    assert partition_ids.value_counts().max() <= 300


def test_bucket_spanning_multiple_blocks_is_fully_aggregated(
    spark, inputs, limit_blocks
):
    limit_blocks(20)
    rows = [
        ("A", timestamp_at(seconds=2 * i), None if i % 7 == 0 else i % 11 - 3.0)
        for i in range(-500, 500)
    ]
    input_dir = inputs(historical_data=rows + rows[::3])
    assert_same_rows(
        resample_closes(spark, input_dir), run_sql(input_dir, RESAMPLE_CLOSES)
    )
