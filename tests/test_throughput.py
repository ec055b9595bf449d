"""Check that a full run avoids redundant history scans and low decoding parallelism."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_same_rows, timestamp_at, collect_rows
from tickweave.operators.blocks import BLOCK
from tickweave.prices.candles import distribute_latest_candles, latest_candles
from tickweave.sources.inputs import read_history
from tickweave.sources.topics import message_columns


def test_splitting_skewed_pair_adds_no_scans_of_other_pairs(
    spark, inputs, limit_blocks
):
    limit_blocks(100)
    rows = [("DENSE", timestamp_at(seconds=i), 1.0) for i in range(1000)] + [
        ("A", timestamp_at(days=day), 1.0) for day in range(50)
    ]
    history = read_history(spark, inputs(historical_data=rows))
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    candles, _ = distribute_latest_candles(
        history.mapInArrow(count_scanned_rows, history.schema)
    )
    assert_same_rows(candles.drop(BLOCK).toArrow(), latest_candles(history))
    assert rows_scanned.value == 3 * len(rows)


def test_single_producer_task_writes_multiple_files_for_parallel_reads(
    spark, topics, monkeypatch
):
    monkeypatch.setattr("tickweave.sources.topics.MESSAGES_PER_FILE", 100)
    columns = message_columns(
        F.timestamp_seconds("id"), F.lit("A"), F.col("id").cast("string")
    )
    assert (
        topics.historical.publish(spark.range(450, numPartitions=1).select(*columns))
        == 450
    )
    file_names = collect_rows(
        topics.historical.read(spark).select("_metadata.file_name")
    )
    assert sorted(Counter(file_names).values()) == [50, 100, 100, 100, 100]
