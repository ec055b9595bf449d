"""Principal component analysis (PCA) of daily returns across all pairs.

The matrix of standardised returns has one row per pair and one column per day. The number of pairs is unbounded, so
the matrix stays distributed and only matrix products indexed by day are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.operators.tiles import to_dense_matrix
from tickweave.prices.daily import MIN_DAYS, daily_returns, pack_returns
from tickweave.session import materialize
from tickweave.sources.inputs import read_history

_LOADINGS_SCHEMA = "id string, factor int, loading double, explained_share double"
# Extra subspace dimensions beyond the requested factors. Higher values mean fewer but more expensive iterations.
_OVERSAMPLING_DIMENSIONS = 125
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-4
_EPSILON = 1e-12


def standardise_returns(returns: DataFrame) -> DataFrame:
    """Convert each pair's returns to packed z-scores, dropping pairs with too few returns or zero variance."""
    pair_window = Window.partitionBy("id")
    z_score = F.try_divide(
        F.col("daily_return") - F.avg("daily_return").over(pair_window),
        F.stddev("daily_return").over(pair_window),
    )
    return pack_returns(
        returns.withColumn("daily_return", z_score).dropna(subset="daily_return"),
        MIN_DAYS,
    )


def compute_factor_loadings(series_df: DataFrame, count: int) -> DataFrame:
    """Compute each pair's ``loading`` on the top ``count`` factors and each factor's explained variance ratio."""
    series_df = materialize(series_df)
    days = np.sort(
        [day for (day,) in series_df.select(F.explode("days")).distinct().collect()]
    )
    if not len(days):
        return series_df.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    eigenvalues, eigenvectors = _compute_top_eigenpairs(series_df, days, count)
    weights = eigenvectors / np.sqrt(eigenvalues)
    variance_ratios = eigenvalues / series_df.agg(F.sum(F.size("days") - 1)).first()[0]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            loadings = to_dense_matrix(batch, days, 0.0) @ weights
            for index, ratio in enumerate(variance_ratios):
                yield batch[["id"]].assign(
                    factor=index + 1, loading=loadings[:, index], explained_share=ratio
                )

    return series_df.mapInPandas(project, _LOADINGS_SCHEMA)


def _compute_top_eigenpairs(
    series_df: DataFrame, days: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top eigenvalues and eigenvectors of the day-by-day scatter matrix using subspace iteration."""
    subspace_dim = min(len(days), count + _OVERSAMPLING_DIMENSIONS)
    product = np.random.default_rng(0).normal(size=(len(days), subspace_dim))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product, day_totals = _multiply_scatter_matrix(series_df, days, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        top_indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[::-1][
            :count
        ]
        eigenvalues = eigenvalues[top_indices]
        rotation = rotation[:, top_indices]
        eigenvectors = basis @ rotation
        if (
            np.linalg.norm(product @ rotation - eigenvectors * eigenvalues, axis=0)
            <= _CONVERGENCE_TOLERANCE * eigenvalues
        ).all():
            return eigenvalues, eigenvectors * np.where(
                day_totals @ eigenvectors < 0, -1, 1
            )
    raise ArithmeticError(f"The factors did not settle in {_MAX_ITERATIONS} passes")


def _multiply_scatter_matrix(
    series_df: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X @ basis`` and the daily totals that fix the eigenvector signs, in one pass over the matrix X."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days), basis.shape[1] + 1))
        for batch in batches:
            matrix = to_dense_matrix(batch, days, 0.0)
            total += matrix.T @ np.column_stack([matrix @ basis, np.ones(len(matrix))])
        yield pd.DataFrame({"day": days, "sums": list(total)})

    by_day = series_df.mapInPandas(
        compute_partial_sums, "day int, sums array<double>"
    ).groupBy("day")
    sums = dict(by_day.agg(Summarizer.sum(array_to_vector(F.col("sums")))).collect())
    total = np.array([sums[day].toArray() for day in days])
    return total[:, :-1], total[:, -1]


def market_factors(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return each pair's loadings on the top principal components of daily returns."""
    return compute_factor_loadings(
        standardise_returns(daily_returns(read_history(spark, data_dir))), count
    )
