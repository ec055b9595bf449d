"""Tests that skew-aware operators, which split hot keys, return the same rows as their naive equivalents."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import kruskal
from tests.support import assert_same_rows, timestamp_at, collect_rows
from tickweave.functions.times import DAY, MICROS_PER_SECOND
from tickweave.operators import smoothing
from tickweave.operators.blocks import BLOCK
from tickweave.operators.graphs import spanning_forest
from tickweave.operators.joins import salted_join, skew_join
from tickweave.operators.moments import Moments
from tickweave.operators.ranking import with_global_row_numbers, top_per_group
from tickweave.operators.series import (
    asof_join,
    with_series_windows,
    mark_periods_to_read,
    with_series_position,
)
from tickweave.operators.smoothing import pack_blocks, with_exponential_averages
from tickweave.operators.trailing import (
    TrailingMetric,
    over_trailing_days,
    over_trailing_rows,
)
from tickweave.operators.versions import deduplicate_by_key
from tickweave.session import session_settings


def series_window():
    return Window.partitionBy("id").orderBy("timestamp")


@pytest.fixture(scope="module")
def series(spark):
    """Return a cached DataFrame with dense, sparse, irregularly spaced and single-row time series."""
    rng = random.Random(1)
    gap_hours_by_pair = {
        "dense": [3],
        "sparse": [24 * 40],
        "lumpy": [1, 1, 1, 24, 24 * 7, 24 * 30, 24 * 100],
    }
    rows = [("single", timestamp_at(), 1.0, 1.0)]
    for pair, gap_hours in gap_hours_by_pair.items():
        hours = np.cumsum(
            rng.choices(gap_hours, k=600 if pair == "dense" else 60)
        ).tolist()
        rows += [
            (
                pair,
                timestamp_at(hours=hour),
                rng.uniform(1, 2),
                rng.choice([None, rng.random()]),
            )
            for hour in hours
        ]
    return spark.createDataFrame(
        rows, "id string, timestamp timestamp, x double, y double"
    ).cache()


def test_deduplicate_by_key_orders_nulls_last(spark):
    versions = [("a", None, 9), ("a", 1, None), ("b", 1, None), ("b", 1, 0)]
    df = spark.createDataFrame(versions, "k string, x int, y int")
    assert collect_rows(deduplicate_by_key(df, ["k"], ["x", "y"], n=F.count("*"))) == [
        ("a", 1, None, 2),
        ("b", 1, 0, 2),
    ]


@pytest.mark.parametrize(("before", "after"), [(0, 0), (1, 0), (0, 1), (30, 0), (5, 3)])
def test_blocked_window_frames_match_native_window_frames(series, before, after):
    def build_frame_columns(window):
        return {
            "frame": F.to_json(
                F.collect_list("x").over(window.rowsBetween(-before, after))
            )
        }

    blocked_df = with_series_windows(
        series, build_frame_columns, before=before, after=after
    )
    assert_same_rows(
        blocked_df.drop(BLOCK), series.withColumns(build_frame_columns(series_window()))
    )


def test_series_positions_are_continuous_across_blocks(series):
    expected_df = series.withColumn(
        "series_rows", F.count("*").over(Window.partitionBy("id"))
    )
    expected_df = expected_df.withColumn(
        "row_num", F.row_number().over(series_window()).cast("bigint")
    )
    assert_same_rows(with_series_position(series).drop(BLOCK), expected_df)


@pytest.mark.parametrize(
    ("operator", "spans"),
    [
        (over_trailing_days, [1, 7, 30]),
        (over_trailing_days, [0, 100]),
        (over_trailing_rows, [2, 30]),
    ],
)
def test_trailing_metrics_match_native_sliding_window(spark, series, operator, spans):
    time_window = Window.partitionBy("id").orderBy(F.unix_micros("timestamp"))
    metrics, expected_columns = {}, {}
    for span in spans:
        is_row_based = operator is over_trailing_rows
        frame = (
            time_window.rowsBetween(-span, 0)
            if is_row_based
            else time_window.rangeBetween(-span * DAY * MICROS_PER_SECOND, 0)
        )
        metrics[f"variation_{span}"] = TrailingMetric(Moments.variation, ("x",), span)
        metrics[f"beta_{span}"] = TrailingMetric(Moments.beta, ("y", "x"), span)
        expected_columns[f"variation_{span}"] = F.stddev_samp("x").over(frame) / F.avg(
            "x"
        ).over(frame)
        expected_columns[f"beta_{span}"] = F.regr_slope("y", "x").over(frame)
    # Small batches split most blocks, and small partitions coalesce differently for a block's own rows and its overlap rows.
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "3k",
    }
    with session_settings(spark, small_batch_conf):
        assert_same_rows(
            operator(series, metrics), series.withColumns(expected_columns)
        )


def test_splitting_hot_pair_by_time_of_day_does_not_affect_results(
    series, limit_blocks
):
    metrics = {
        "rows": TrailingMetric(Moments.size, ("y",), 0),
        "variation": TrailingMetric(Moments.variation, ("x",), 1),
        "correlation": TrailingMetric(Moments.correlation, ("y", "x"), 30),
    }
    limit_blocks(50)
    assert_same_rows(
        over_trailing_days(series, metrics, series), over_trailing_days(series, metrics)
    )


@pytest.mark.parametrize("weight", [0.01, 0.99])
def test_ema_is_continuous_across_blocks(series, weight):
    blocks_df = with_exponential_averages(
        pack_blocks(series, "x"), "x", {"level": weight}
    )
    actual = (
        blocks_df.select("id", F.inline(F.arrays_zip("timestamp", "x", "level")))
        .orderBy("id", "timestamp")
        .toPandas()
    )
    assert len(actual) == series.count()
    for _, rows in actual.groupby("id"):
        expected_ema = rows["x"].iloc[0]
        for value, actual_ema in zip(rows["x"], rows["level"], strict=True):
            expected_ema += weight * (value - expected_ema)
            assert actual_ema == pytest.approx(expected_ema, rel=1e-12)


@pytest.mark.parametrize("block_rows", [150, 200])
def test_smoothing_buffers_at_most_one_block_plus_one_batch(
    spark, monkeypatch, block_rows
):
    # Stub the smoother so that each output value reports the size of its batch.
    monkeypatch.setattr(
        smoothing,
        "_smooth_runs",
        lambda values, *_: np.full(len(values), float(len(values))),
    )
    df = spark.range(30_000).selectExpr(
        "'A' AS id",
        "timestamp_seconds(id) AS timestamp",
        "1d AS x",
        f"id div {block_rows} AS {BLOCK}",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        blocks_df = with_exponential_averages(pack_blocks(df, "x"), "x", {"level": 0.5})
        buffer_sizes = blocks_df.select(F.explode("level")).toArrow()[0].to_numpy()
    assert len(buffer_sizes) == 30_000
    assert buffer_sizes.max() <= block_rows + 100


def test_periods_to_read_are_selected_by_row_count_not_week_count(spark):
    week_stats = [
        (0, 9, False),
        (5, 1, False),
        (30, 2, False),
        (31, 0, True),
        (40, 3, False),
        (41, 1, False),
    ]
    weeks_df = spark.createDataFrame(
        week_stats, "week int, rows bigint, touched boolean"
    ).withColumn("id", F.lit("A"))
    assert collect_rows(
        mark_periods_to_read(weeks_df, "week", 3).where("in_reach"), "week"
    ) == [(5,), (30,), (31,), (40,)]


def test_ranking_matches_native_window_for_skewed_group_with_ties(
    spark, many_partitions
):
    df = spark.range(5000).select(
        "id",
        F.when(F.col("id") % 7 == 0, "rare").alias("kind"),
        (F.col("id") % 50 == 0).alias("score"),
    )
    order_by = [F.desc("score"), "id"]
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    )
    assert collect_rows(
        with_global_row_numbers(df, order_by, {"place": ["kind"]})
    ) == collect_rows(expected_df)
    for limit in (3, 1500):
        assert_same_rows(
            top_per_group(df, ["kind"], order_by, limit, "place"),
            expected_df.where(F.col("place") <= limit),
        )


def test_asof_join_matches_rows_in_previous_block(spark):
    boundary_day = 17
    candles_df = spark.createDataFrame(
        [("A", timestamp_at(days=boundary_day, hours=-1), 5.0)],
        ["id", "timestamp", "close"],
    )
    query_times = [
        timestamp_at(days=boundary_day, hours=hours)
        for hours in (-2, -1, 0, 23, 23.001)
    ]
    queries_df = spark.createDataFrame(
        [("A", timestamp) for timestamp in query_times] + [("B", query_times[2])],
        "id string, asked timestamp",
    )
    joined_df = asof_join(queries_df, candles_df, "asked", DAY).select(
        "id", "asked", "match.close"
    )
    assert [close for *_, close in collect_rows(joined_df)] == [
        None,
        5.0,
        5.0,
        5.0,
        None,
        None,
    ]


def test_skew_join_spreads_hot_key_across_tasks_without_losing_rows(
    spark, many_partitions
):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    lookup_df = spark.range(-1, 6000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    joined_df = skew_join(df, lookup_df, "key", "id", "left").withColumn(
        "task", F.spark_partition_id()
    )
    actual = collect_rows(joined_df, "id", "value", "task")
    assert [value for _, value, _ in actual] == [
        -2 if n % 3 == 0 else 2 * n if n < 6000 else None for n in range(9000)
    ]
    assert len({task for _, value, task in actual if value == -2}) > 4


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(500).withColumn("key", F.least("id", F.lit(2)))
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2, "hot")], "key bigint, label string"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], spread_by="id"), df.join(lookup_df, "key")
    )


def test_spanning_forest_matches_kruskal(spark):
    rng = random.Random(3)
    chain_edges = {
        (f"c{step:02}", f"c{step + 1:02}"): float(step) for step in range(20)
    }
    nodes = [f"t{index:02}" for index in range(40)]
    random_edges = {
        tuple(sorted(rng.sample(nodes, 2))): rng.choice([1.0, 2.0]) for _ in range(90)
    }
    edges = (
        pd.Series(chain_edges | random_edges, name="strength")
        .rename_axis(["id_a", "id_b"])
        .reset_index()
    )
    expected_edges, component_by_node = kruskal(edges)

    forest = collect_rows(
        spanning_forest(spark.createDataFrame(edges)), "id_a", "id_b", "tree"
    )
    assert [(id_a, id_b) for id_a, id_b, _ in forest] == expected_edges
    label_pairs = {(component_by_node[id_a], tree) for id_a, _, tree in forest}
    assert (
        len(label_pairs)
        == len({tree for _, tree in label_pairs})
        == len(set(component_by_node.values()))
    )
