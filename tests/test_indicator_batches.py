"""Tests that smoothed indicators process bounded batches in Python and are independent of batch boundaries."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, timestamp_at
from tickweave.metrics.indicators import (
    exponential_moving_averages,
    relative_strength_index,
)
from tickweave.operators import smoothing
from tickweave.session import session_settings

DAYS, BATCH_ROWS = 40, 25
HISTORY = [
    (f"P{pair}", timestamp_at(days=day), 1.0 + (day * pair) % 7)
    for pair in range(60)
    for day in range(DAYS)
]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}


@pytest.mark.parametrize(
    ("indicator", "column"),
    [
        (exponential_moving_averages, "signal_line"),
        (relative_strength_index, "avg_gain"),
    ],
)
def test_batch_size_is_bounded_and_does_not_affect_results(
    spark, inputs, monkeypatch, indicator, column
):
    input_dir = inputs(historical_data=HISTORY)
    expected = indicator(spark, input_dir).toArrow()
    with session_settings(spark, SMALL_BATCH_CONF):
        assert_same_rows(indicator(spark, input_dir), expected)
        # Stub the smoother so that each output value reports the size of its batch.
        monkeypatch.setattr(
            smoothing,
            "_smooth_runs",
            lambda values, *_: np.full(len(values), float(len(values))),
        )
        assert (
            indicator(spark, input_dir).toArrow()[column].to_numpy().max()
            <= DAYS + BATCH_ROWS
        )


def test_candle_burst_is_smoothed_correctly_in_multiple_batches(
    spark, inputs, monkeypatch
):
    closes = 1.0 + np.arange(45_000) % 97
    input_dir = inputs(
        historical_data=[
            ("A", timestamp_at(milliseconds=step), close)
            for step, close in enumerate(closes)
        ]
    )
    actual = (
        exponential_moving_averages(spark, input_dir).orderBy("timestamp").toArrow()
    )
    fast_ema, slow_ema = (
        pd.Series(closes).ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    expected = {
        "ema_12": fast_ema,
        "ema_26": slow_ema,
        "signal_line": (fast_ema / slow_ema).ewm(span=9, adjust=False).mean(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name].to_numpy(), values, rtol=1e-12)
    # Stub the smoother so that each output value reports the size of its batch.
    monkeypatch.setattr(
        smoothing,
        "_smooth_runs",
        lambda values, *_: np.full(len(values), float(len(values))),
    )
    assert (
        exponential_moving_averages(spark, input_dir)
        .toArrow()["signal_line"]
        .to_numpy()
        .max()
        < len(closes) / 2
    )
