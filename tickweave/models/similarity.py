"""Correlation and similarity searches over the daily returns of trading pairs."""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK, TOP_PRODUCTS
from tickweave.functions.statistics import TIE_DECIMALS, correlation
from tickweave.operators.ranking import top_per_group
from tickweave.operators.tiles import (
    TILE_SIZE,
    Tile,
    select_nearest_neighbours,
    compare_tiles,
    select_pairs,
)
from tickweave.prices.daily import (
    MIN_DAYS,
    daily_returns,
    daily_returns_with_benchmark,
    pack_returns,
)
from tickweave.prices.snapshots import latest_day_snapshots, top_pairs_by_notional
from tickweave.sources.inputs import read_history, read_snapshots

COMOVEMENT_THRESHOLD = 0.8
MIN_DOWN_DAYS = 20

_CORRELATIONS_SCHEMA = (
    "id_a string, id_b string, common_days bigint, correlation double"
)

# A variance below this fraction of the raw sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3


def correlate(
    left: Tile, right: Tile, min_days: int = MIN_DAYS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise counts of common days and the Pearson correlations over those days.

    The correlation is NaN with fewer than ``min_days`` common days, or if either series is constant over them.
    """
    (x, mask_x), (y, mask_y) = _centre_on_median(left), _centre_on_median(right)
    common_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_sq_x - sum_x**2 / common_days
        scatter_y = sum_sq_y - sum_y**2 / common_days
        pearson = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            scatter_x * scatter_y
        )
    is_defined = (common_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_unstable = is_defined & (
        (scatter_x < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (scatter_y < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row, column in np.argwhere(is_unstable):
        pearson[row, column] = _correlate_directly(
            left.returns[row], right.returns[column]
        )
    return common_days.astype(np.int64), np.where(
        is_defined, np.clip(pearson, -1, 1), np.nan
    )


def _centre_on_median(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-filled returns centred on their median, which is robust to outliers, and the validity mask."""
    is_present = ~np.isnan(tile.returns)
    median = pd.DataFrame(tile.returns).median(axis=1).to_numpy()
    return np.where(is_present, tile.returns - median[:, None], 0.0), is_present.astype(
        float
    )


def _correlate_directly(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def comoving_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = COMOVEMENT_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all combinations of two trading pairs whose daily return correlation is at least ``threshold``."""

    def select_correlated(left: Tile, right: Tile) -> pd.DataFrame:
        common_days, pearson = correlate(left, right)
        return select_pairs(
            left,
            right,
            pearson >= threshold,
            common_days=common_days,
            correlation=pearson,
        )

    series = pack_returns(daily_returns(read_history(spark, data_dir)), MIN_DAYS)
    return compare_tiles(series, select_correlated, _CORRELATIONS_SCHEMA, tile_size)


def top_pairs_correlation_matrix(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the full daily return correlation matrix for the most traded pairs of the latest snapshot day."""
    top_pairs = top_pairs_by_notional(
        latest_day_snapshots(read_snapshots(spark, data_dir)), limit
    )
    ids = [row.id for row in top_pairs.select("id").collect()]
    returns = daily_returns(read_history(spark, data_dir).where(F.col("id").isin(ids)))
    a, b = (
        returns.select("day", "id", "daily_return").toDF("day", f"id_{side}", side)
        for side in "ab"
    )
    agg_exprs = (
        F.count("*").alias("common_days"),
        F.when(F.count("*") >= MIN_DAYS, correlation("a", "b")),
    )
    correlations = (
        a.join(b, "day")
        .groupBy("id_a", "id_b")
        .agg(*agg_exprs)
        .toDF("id_a", "id_b", "common_days", "correlation")
    )
    # Left join from the full grid so that a top pair with no returns keeps its row and column in the matrix.
    id_grid = spark.createDataFrame(list(product(ids, ids)), "id_a string, id_b string")
    return id_grid.join(correlations, ["id_a", "id_b"], "left").fillna(
        {"common_days": 0}
    )


def hedge_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    benchmark: str = BENCHMARK,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """For each pair, return the ``count`` pairs least correlated with it on days when the benchmark falls."""

    def select_least_correlated(left: Tile, right: Tile) -> pd.DataFrame:
        common_days, pearson = correlate(left, right, MIN_DOWN_DAYS)
        return select_nearest_neighbours(
            left,
            right,
            pearson.round(TIE_DECIMALS),
            count,
            common_days=common_days,
            correlation=pearson,
        )

    down_days = daily_returns_with_benchmark(
        read_history(spark, data_dir), benchmark
    ).where(F.col("btc_return") < 0)
    schema = (
        "id string, partner string, cost double, common_days bigint, correlation double"
    )
    candidates = compare_tiles(
        pack_returns(down_days, MIN_DOWN_DAYS),
        select_least_correlated,
        schema,
        tile_size,
    )
    ranked = top_per_group(candidates, ["id"], ["cost", "partner"], count, "place")
    return ranked.select(
        "id", "place", F.col("partner").alias("hedge_id"), "common_days", "correlation"
    )


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, *, count: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each pair's ``count`` nearest neighbours by cosine similarity of daily returns.

    Daily returns are mostly noise, so the fifth neighbour is barely closer than the fiftieth, and an index would have
    to scan most pairs to find it. A brute-force matrix product per tile combination costs no more and is exact.
    """

    def select_most_similar(left: Tile, right: Tile) -> pd.DataFrame:
        x, y = (np.nan_to_num(tile.returns) for tile in (left, right))
        cosine = (x @ y.T) / np.outer(
            np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
        )
        return select_nearest_neighbours(left, right, -cosine, count)

    series = pack_returns(daily_returns(read_history(spark, data_dir)), MIN_DAYS)
    nonzero_series = series.where(F.exists("returns", lambda value: value != 0))
    candidates = compare_tiles(
        nonzero_series,
        select_most_similar,
        "id string, partner string, cost double",
        tile_size,
    )
    ranked = top_per_group(candidates, ["id"], ["cost", "partner"], count, "place")
    return ranked.select(
        "id",
        "place",
        F.col("partner").alias("neighbour_id"),
        (-F.col("cost")).alias("similarity"),
    )
