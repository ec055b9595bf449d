"""Tests comparing sliding moments with exact arithmetic computed independently for each window."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickweave.operators.moments import Points, sliding_moments

values = st.sampled_from([math.nan, 0.0, 0.1, 0.1, -0.1, 3.0, 1e-9, 1e9, 1e9 + 0.001])
steps = st.sampled_from([1, 1, 1, 2, 5, 10**12])
rows = st.lists(
    st.tuples(st.sampled_from([False] * 7 + [True]), steps, values, values),
    min_size=1,
    max_size=40,
)


def exact_comoment(xs, ys):
    xs, ys = ([Fraction(value) for value in column] for column in (xs, ys))
    sum_xy = sum(x * y for x, y in zip(xs, ys, strict=True))
    return float(sum_xy - sum(xs) * sum(ys) / len(xs)) if xs else 0.0


@settings(deadline=None, database=None, derandomize=True)
@given(rows, st.integers(0, 12))
def test_sliding_moments_match_exact_values_per_window(rows, span):
    is_series_start, gaps, *columns = map(np.array, zip(*rows, strict=True))
    is_series_start[0] = True
    series_ids = np.cumsum(is_series_start)
    matrix = np.array(columns)
    positions = np.concatenate(
        [
            np.cumsum(gaps[series_ids == series_id]) - 7
            for series_id in np.unique(series_ids)
        ]
    )
    actual = sliding_moments(Points(matrix), positions, is_series_start, span)

    for row, position in enumerate(positions):
        in_window = (
            (series_ids == series_ids[row])
            & (position - span <= positions)
            & (positions <= position)
        )
        x, y = matrix[:, in_window & ~np.isnan(matrix).any(axis=0)]
        scatter_x = exact_comoment(x, x)
        scatter_y = exact_comoment(y, y)
        tolerance = 1e-12 * math.sqrt(scatter_x * scatter_y)
        assert actual.rows[row] == len(x)
        assert actual.total[0, row] == pytest.approx(
            math.fsum(x), abs=1e-14 * np.abs(x).sum()
        )
        assert actual.scatter[0, 0, row] == pytest.approx(scatter_x, rel=1e-12, abs=0)
        assert actual.scatter[0, 1, row] == pytest.approx(
            exact_comoment(x, y), abs=tolerance
        )
        assert (
            np.isnan(actual.beta()[row])
            == np.isnan(actual.correlation()[row])
            == (scatter_x * scatter_y == 0)
        )
        assert np.isnan(actual.deviation()[row]) == (len(x) < 2)
