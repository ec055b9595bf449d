"""Per-pair GARCH(1,1) model of the volatility response to shocks (alpha) and its persistence (beta).

Variance targeting fixes the long-run variance at the pair's mean squared return, leaving two parameters. The
likelihood can have several local maxima, so a coarse grid search over all feasible values is followed by a finer
search around the best point.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.prices.daily import daily_returns, pack_returns
from tickweave.sources.inputs import read_history

MIN_RETURNS = 60
MAX_PERSISTENCE = 0.99

# Spacing and radius of each grid, in thousandths.
SEARCH_GRIDS = ((50, 1000), (5, 45))


def evaluate_garch(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood and one-step-ahead variance, vectorised over candidate parameters."""
    squared_returns = returns**2
    long_run_var = squared_returns.mean()
    variances = np.vstack(
        [
            np.full_like(alpha, long_run_var),
            (1 - alpha - beta) * long_run_var + np.outer(squared_returns, alpha),
        ]
    )
    for previous, current in zip(variances[:-1], variances[1:], strict=True):
        current += beta * previous
    in_sample_var = variances[:-1]
    return (
        -(np.log(in_sample_var) + squared_returns[:, None] / in_sample_var).sum(axis=0)
        / 2,
        variances[-1],
    )


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Return the best alpha and beta, their log-likelihood and the next day's volatility."""
    centre = np.zeros((2, 1))
    for spacing, radius in SEARCH_GRIDS:
        offsets = np.arange(-radius, radius + 1, spacing)
        grid = centre + np.reshape(np.meshgrid(offsets, offsets), (2, -1))
        grid = grid[
            :, (grid >= 0).all(axis=0) & ((grid / 1000).sum(axis=0) <= MAX_PERSISTENCE)
        ]
        log_likelihood, next_variance = evaluate_garch(returns, *(grid / 1000))
        best_index = log_likelihood.argmax()
        centre = grid[:, [best_index]]
    alpha, beta = centre.ravel() / 1000
    return alpha, beta, log_likelihood[best_index], np.sqrt(next_variance[best_index])


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each pair and forecast its next-day volatility."""

    @F.pandas_udf(
        "alpha double, beta double, log_likelihood double, next_volatility double"
    )
    def fit(returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_garch, returns),
            columns=["alpha", "beta", "log_likelihood", "next_volatility"],
        )

    return (
        pack_returns(daily_returns(read_history(spark, data_dir)), MIN_RETURNS)
        .where(F.exists("returns", lambda value: value != 0))
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            "id",
            F.size("days").cast("bigint").alias("days"),
            fit("returns").alias("fit"),
        )
        .select("id", "days", "fit.*")
    )
