"""Sliding-window moments over an array, with a per-row cost independent of the window length.

Running sums that subtract expired rows permanently lose precision after an outlier. Instead, rows are split into
window-length runs. Each window is a suffix of one run plus a prefix of the next, so no row is ever subtracted.
Each part is shifted by one of its own values, which preserves precision and gives constant values zero scatter.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd


class Points(NamedTuple):
    """Input observations, with one array of ``values`` per column. Rows containing NaN are ignored.

    A point may aggregate several ``rows``, in which case it holds their means and their ``scatter`` matrix.
    """

    values: np.ndarray
    rows: np.ndarray | float = 1.0
    scatter: np.ndarray | float = 0.0


class Moments(NamedTuple):
    """Per-window moments: the number of complete rows, their ``total`` per column and their ``scatter`` matrix.

    Univariate statistics use the first column; bivariate ones relate it to the second. Undefined results are NaN.
    """

    rows: np.ndarray
    total: np.ndarray
    scatter: np.ndarray

    def size(self) -> np.ndarray:
        """Return the number of complete rows."""
        return self.rows

    def deviation(self) -> np.ndarray:
        """Return the sample standard deviation."""
        return np.sqrt(_safe_divide(self.scatter[0, 0], self.rows - 1, self.rows > 1))

    def variation(self) -> np.ndarray:
        """Return the coefficient of variation."""
        return _safe_divide(
            self.deviation() * self.rows, self.total[0], self.total[0] != 0
        )

    def beta(self) -> np.ndarray:
        """Return the covariance divided by the second column's variance, or NaN if either column is constant."""
        return _safe_divide(
            self.scatter[0, 1],
            self.scatter[1, 1],
            (self.scatter[0, 0] > 0) & (self.scatter[1, 1] > 0),
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation, or NaN if either column is constant."""
        scale = np.sqrt(self.scatter[0, 0] * self.scatter[1, 1])
        return _safe_divide(self.scatter[0, 1], scale, scale > 0).clip(-1, 1)


def sliding_moments(
    points: Points, positions: np.ndarray, is_series_start: np.ndarray, lookback: int
) -> Moments:
    """Compute moments over the window from ``lookback`` positions before each row through that row, per series.

    Several series may be concatenated, each with increasing ``positions`` and ``is_series_start`` set on its first row.
    """
    width = lookback + 1
    run_ids = np.cumsum(is_series_start | (np.diff(positions // width, prepend=0) != 0))
    # Map all series onto one axis by treating long gaps and series boundaries as steps of one window width.
    global_positions = np.cumsum(
        np.where(
            is_series_start, width, np.minimum(np.diff(positions, prepend=0), width)
        )
    )
    window_starts = np.searchsorted(global_positions, global_positions - lookback)

    prefix = _cumulative_sums_by_run(points, run_ids)
    reverse_sums = _cumulative_sums_by_run(
        Points(*(np.atleast_1d(field)[..., ::-1] for field in points)), run_ids[::-1]
    )
    suffix = _PartialSums(
        *(
            np.where(
                run_ids[window_starts] < run_ids,
                sums.take(-1 - window_starts, axis=-1),
                0.0,
            )
            for sums in reverse_sums
        )
    )

    counts = suffix.rows + prefix.rows
    mean_delta = np.where(
        suffix.rows * prefix.rows > 0,
        (prefix.anchor - suffix.anchor) + (prefix.offset - suffix.offset),
        0.0,
    )
    between_scatter = _outer_product(mean_delta) * (
        suffix.rows * prefix.rows / np.maximum(counts, 1)
    )
    return Moments(
        counts,
        suffix.total + prefix.total,
        suffix.scatter + prefix.scatter + between_scatter,
    )


class _PartialSums(NamedTuple):
    """Aggregates for part of a window. Its mean is ``anchor + offset``, where ``anchor`` is one of its values."""

    rows: np.ndarray
    total: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray


def _cumulative_sums_by_run(points: Points, run_ids: np.ndarray) -> _PartialSums:
    """Compute cumulative sums that reset at the start of each run."""
    num_cols, num_points = points.values.shape
    is_complete = ~np.isnan(points.values).any(axis=0)
    values = np.where(is_complete, points.values, 0.0)
    weights = is_complete * points.rows
    complete_indices = np.flatnonzero(is_complete)
    is_anchor = np.zeros(num_points, dtype=bool)
    is_anchor[complete_indices] = np.diff(run_ids[complete_indices], prepend=-1) != 0
    anchor = values[:, np.maximum.accumulate(is_anchor * np.arange(num_points))]
    shifted = np.where(is_complete, values - anchor, 0.0)

    products = _outer_product(shifted) * weights + np.where(
        is_complete, points.scatter, 0.0
    )
    terms = np.vstack(
        [weights, values * weights, shifted * weights, products.reshape(-1, num_points)]
    )
    sums = pd.DataFrame(terms.T).groupby(run_ids, sort=False).cumsum().to_numpy().T
    (counts,), total, shifted_sums, product_sums = np.split(
        sums, [1, 1 + num_cols, 1 + 2 * num_cols]
    )
    offset = shifted_sums / np.maximum(counts, 1)
    return _PartialSums(
        counts,
        total,
        anchor,
        offset,
        product_sums.reshape(num_cols, num_cols, num_points)
        - _outer_product(offset) * counts,
    )


def _outer_product(columns: np.ndarray) -> np.ndarray:
    return columns[:, None] * columns[None, :]


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, is_defined: np.ndarray
) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.full(len(numerator), np.nan), where=is_defined
    )
