"""Tests for the three metric tables, using series small enough to verify by hand."""

import math

import pytest

from tests.support import assert_same_rows, timestamp_at, collect_rows
from tickweave import schemas
from tickweave.metrics.beta import beta_table
from tickweave.metrics.incremental import CANDLE_METRICS, refresh_metrics
from tickweave.metrics.indicators import relative_strength_index
from tickweave.metrics.price_index import with_price_index
from tickweave.metrics.transform import MetricSettings, transform_all_metrics
from tickweave.metrics.volatility import (
    volatility_table,
    with_calendar_volatility,
    with_volatility,
)
from tickweave.prices.candles import latest_candles
from tickweave.sources.tables import KeyedTable


def make_history_df(spark, rows):
    return spark.createDataFrame(
        [(*row, None) for row in rows], schemas.HISTORICAL_DATA
    )


def make_daily_candles_df(spark, **closes):
    rows = [
        (pair, timestamp_at(days=day), close, None)
        for pair, series in closes.items()
        for day, close in enumerate(series)
    ]
    return latest_candles(make_history_df(spark, rows), "partition_date")


def collect_by_pair(df, *columns):
    values_by_pair = {}
    for pair, _, *values in collect_rows(df, "id", "timestamp", *columns):
        values_by_pair.setdefault(pair, []).append(
            values[0] if len(values) == 1 else tuple(values)
        )
    return values_by_pair


def test_price_index_always_uses_first_close_as_base(spark):
    candles_df = make_daily_candles_df(
        spark,
        plain=[4.0, math.nan, 5.0],
        missing=[None, 5.0],
        zero=[0.0, 5.0],
        negative=[-2.0, 1.0],
    )
    assert collect_by_pair(with_price_index(candles_df), "price_index") == {
        "plain": [100.0, None, 125.0],
        "missing": [None, None],
        "zero": [None, None],
        "negative": [100.0, -50.0],
    }


def test_volatility_handles_degenerate_windows(spark):
    candles_df = make_daily_candles_df(
        spark,
        flat=[0.1, 0.1],
        no_mean=[-1.0, 1.0],
        no_low=[0.0, 2.0],
        holes=[3.0, None, None],
    )
    actual = collect_by_pair(
        volatility_table(candles_df, 1),
        "volatility_1d",
        "coefficient_variation_1d",
        "price_range_1d",
    )
    assert actual == {
        "flat": [(None, None, 0.0), (0.0, 0.0, 0.0)],
        "no_mean": [(None, None, 0.0), (math.sqrt(2), None, -200.0)],
        "no_low": [(None, None, None), (math.sqrt(2), math.sqrt(2), None)],
        "holes": [(None, None, 0.0), (None, None, 0.0), (None, None, None)],
    }


def test_outlier_does_not_affect_volatility_after_leaving_window(spark):
    actual = collect_by_pair(
        with_calendar_volatility(
            make_daily_candles_df(spark, A=[1e15, 0.1, 0.1, 0.1, 0.1]), [2]
        ),
        "volatility_2d",
    )["A"]
    assert actual[0] is None
    assert min(actual[1:3]) > 1e14
    assert actual[3:] == [0.0, 0.0]


def test_beta_requires_nonzero_variance_in_both_series(spark):
    candles_df = make_daily_candles_df(
        spark,
        M=[8.0, 10.0, 7.5, None, 9.0],
        double=[8.0, 12.0, 6.0, 6.0, 7.0],
        flat=[2.0] * 5,
    )
    assert collect_by_pair(beta_table(candles_df, benchmark="M"), "beta_30d") == {
        "M": [None, 1.0, 1.0],
        "double": [None, 2.0, 2.0],
        "flat": [None, None, None],
    }


def test_rsi_starts_at_fourteenth_price_change(spark, inputs):
    closes = {
        "short": range(1, 15),
        "rising": range(1, 16),
        "falling": range(17, 0, -1),
        "flat": [3] * 16,
    }
    rows = [
        (pair, timestamp_at(days=day), close)
        for pair, series in closes.items()
        for day, close in enumerate(series)
    ]
    actual = collect_rows(
        relative_strength_index(spark, inputs(historical_data=rows)), "id", "rsi"
    )
    assert actual == [("falling", 0.0)] * 3 + [("flat", None)] * 2 + [("rising", 100.0)]


def test_transform_overwrites_and_previews_tables(spark, inputs, warehouse, capsys):
    input_dir = inputs(
        historical_data=[
            (pair, timestamp_at(hours=hour), 1.0 + hour % 3)
            for pair in "AM"
            for hour in range(6)
        ]
    )
    settings = MetricSettings(volatility_window=2, beta_window=3, benchmark="M")
    dry_run_result = transform_all_metrics(
        spark, input_dir, settings=settings, write=False, warehouse=warehouse
    ).toArrow()
    assert not spark.catalog.listTables(warehouse.dataset)

    transform_all_metrics(spark, input_dir, warehouse=warehouse)
    capsys.readouterr()
    assert_same_rows(
        transform_all_metrics(spark, input_dir, settings=settings, warehouse=warehouse),
        dry_run_result,
    )
    table_names = ("price_indices", "volatility_metrics", "beta_metrics")
    tables = {name: spark.table(warehouse.qualified(name)) for name in table_names}
    assert [table.count() for table in tables.values()] == [12, 12, 10]
    assert "volatility_2d" in tables["volatility_metrics"].columns
    assert "beta_3d" in tables["beta_metrics"].columns
    assert [
        len(preview.splitlines())
        for preview in capsys.readouterr().err.split("Preview")[1:]
    ] == [7, 7, 7]


@pytest.mark.parametrize(
    ("delivery", "rows_affected"),
    [
        pytest.param(
            ("A", timestamp_at(days=101), 9.0, timestamp_at(days=500)),
            8,
            id="late candle",
        ),
        pytest.param(
            ("A", timestamp_at(days=100), 9.0, timestamp_at(days=500)),
            8,
            id="revised candle",
        ),
        pytest.param(
            ("A", timestamp_at(days=100), 9.0, timestamp_at(days=300)),
            0,
            id="outdated delivery",
        ),
        pytest.param(
            ("A", timestamp_at(days=-70), 9.0, timestamp_at(days=500)),
            31,
            id="earlier first candle",
        ),
        pytest.param(
            ("A", timestamp_at(), None, timestamp_at(days=500)),
            30,
            id="first close withdrawn",
        ),
    ],
)
def test_incremental_refresh_upserts_only_affected_rows(
    spark, warehouse, monkeypatch, delivery, rows_affected
):
    rows = [
        (pair, timestamp_at(days=10 * step), 1.0 + step % 4, timestamp_at(days=400))
        for pair in "AB"
        for step in range(30)
    ]
    initial_df = make_history_df(spark, rows)
    incremental_df = make_history_df(spark, [delivery])
    refresh_metrics(warehouse, initial_df, "old")
    upsert_counts = []
    original_upsert = KeyedTable.upsert

    def count_and_upsert(table, changes):
        if table.spec == CANDLE_METRICS:
            upsert_counts.append(changes.count())
        original_upsert(table, changes)

    monkeypatch.setattr(KeyedTable, "upsert", count_and_upsert)
    refreshed_df = refresh_metrics(warehouse, incremental_df, "new")
    columns = ["id", "timestamp", "close", "price_index", "volatility_7d"]
    rebuilt_df = with_volatility(
        with_price_index(latest_candles(initial_df.union(incremental_df)))
    )
    assert_same_rows(refreshed_df.select(columns), rebuilt_df.select(columns))
    refresh_metrics(warehouse, incremental_df, "again")
    assert upsert_counts == [rows_affected, 0]
