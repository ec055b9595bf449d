"""Comparing every daily series with every other one, without ever making a row per couple.

The series are dealt into tiles of bounded size. One task takes two tiles, scores them with a few matrix products and
emits only the couples worth keeping. The search is exact, and the shuffle carries each series once per tile instead
of once per partner.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.session import materialize

TILE_SIZE = 1024


@dataclass(frozen=True)
class Tile:
    """Some pairs in id order, with their returns as a pairs-by-days matrix that is NaN on missing days."""

    ids: np.ndarray
    returns: np.ndarray


def to_dense_matrix(
    series: pd.DataFrame, days: np.ndarray, missing: float
) -> np.ndarray:
    """Lay packed series out over the sorted ``days``, one matrix row each."""
    matrix = np.full((len(series), len(days)), missing)
    for row, (own_days, returns) in enumerate(
        zip(series["days"], series["returns"], strict=True)
    ):
        matrix[row, np.searchsorted(days, own_days)] = returns
    return matrix


def compare_tiles(
    series: DataFrame,
    compare: Callable[[Tile, Tile], pd.DataFrame],
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Call ``compare`` once on every two tiles of packed series (``id``, ``days``, ``returns``).

    Each tile also meets itself, in which case both arguments are the same object.
    """
    series = materialize(series)
    cores = series.sparkSession.sparkContext.defaultParallelism
    count = series.count()
    # Fewer series still get enough meetings to keep the cores busy.
    tiles = max(math.ceil(count / tile_size), math.isqrt(min(2 * cores, count)), 1)

    def run(meeting: tuple, members: pd.DataFrame) -> pd.DataFrame:
        days = np.unique(np.concatenate(members["days"].to_list()))
        present = {
            number: Tile(part["id"].to_numpy(), to_dense_matrix(part, days, np.nan))
            for number, part in members.sort_values("id").groupby("tile")
        }
        if not present.keys() >= set(meeting):
            return pd.DataFrame()
        return compare(*(present[number] for number in meeting))

    return (
        series.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .repartition(max(cores, tiles * tiles // 32), "low", "high")
        .groupBy("low", "high")
        .applyInPandas(run, schema)
    )


def select_pairs(
    left: Tile, right: Tile, keep: np.ndarray, **figures: np.ndarray
) -> pd.DataFrame:
    """List the couples that a matrix marks, each once as ``id_a`` < ``id_b``, with their cells of ``figures``."""
    rows, columns = np.nonzero(np.triu(keep, 1) if left is right else keep)
    names, places = np.unique(
        np.concatenate([left.ids, right.ids]), return_inverse=True
    )
    first = places[rows]
    second = places[len(left.ids) + columns]
    return pd.DataFrame(
        {
            "id_a": names[np.minimum(first, second)],
            "id_b": names[np.maximum(first, second)],
            **{name: matrix[rows, columns] for name, matrix in figures.items()},
        }
    )


def select_nearest_neighbours(
    left: Tile, right: Tile, cost: np.ndarray, count: int, **figures: np.ndarray
) -> pd.DataFrame:
    """For each ``id`` of either tile, its ``count`` partners in the other with the lowest ``cost`` that is not NaN.

    Ties go to the smaller partner. A pair's best partners overall are among its best of each tile.
    """

    def pick(own: Tile, other: Tile, matrices: dict[str, np.ndarray]) -> pd.DataFrame:
        best = np.argsort(matrices["cost"], axis=1, kind="stable")[:, :count]
        rows = np.repeat(np.arange(len(own.ids)), best.shape[1])
        columns = best.ravel()
        cells = {name: matrix[rows, columns] for name, matrix in matrices.items()}
        return pd.DataFrame(
            {"id": own.ids[rows], "partner": other.ids[columns], **cells}
        ).dropna(subset="cost")

    if left is right:
        return pick(
            left,
            left,
            {
                "cost": np.where(np.eye(len(left.ids), dtype=bool), np.nan, cost),
                **figures,
            },
        )
    forwards = {"cost": cost, **figures}
    backwards = {name: matrix.T for name, matrix in forwards.items()}
    return pd.concat([pick(left, right, forwards), pick(right, left, backwards)])
