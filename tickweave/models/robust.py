"""Robust beta estimation using Huber regression, which caps the influence of bad ticks and one-off jumps."""

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK
from tickweave.prices.daily import MIN_DAYS, daily_returns_with_benchmark, pack_returns
from tickweave.sources.inputs import read_history

# Huber threshold (delta): the loss is quadratic for residuals up to this magnitude and linear beyond it.
HUBER_BEND = 0.05

_MAX_STEPS = 10_000
_OUTLIER_CURVATURE = 1e-6


def huber_loss(residuals: np.ndarray) -> float:
    """Return the total Huber loss of the residuals."""
    magnitude = np.abs(residuals)
    return float(
        np.where(
            magnitude <= HUBER_BEND,
            magnitude**2 / 2,
            HUBER_BEND * (magnitude - HUBER_BEND / 2),
        ).sum()
    )


def fit_huber(market: np.ndarray, own: np.ndarray) -> tuple[float, float, float]:
    """Regress a pair's returns (``own``) on the market returns, and return alpha, beta and the Huber loss.

    The loss is convex and piecewise quadratic, so Newton's method with an exact line search converges to its minimum.
    """
    alpha, beta, loss = 0.0, 0.0, huber_loss(own)
    for _ in range(_MAX_STEPS):
        residuals = own - alpha - beta * market
        alpha_step, beta_step = _newton_direction(market, residuals)
        step_size = _line_search(residuals, alpha_step + beta_step * market)
        next_alpha = alpha + step_size * alpha_step
        next_beta = beta + step_size * beta_step
        next_loss = huber_loss(own - next_alpha - next_beta * market)
        if not next_loss < loss:
            return alpha, beta, loss
        alpha = next_alpha
        beta = next_beta
        loss = next_loss
    raise ArithmeticError(f"The Huber regression did not settle in {_MAX_STEPS} steps")


def _newton_direction(market: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    # Outliers have zero curvature; a small positive value keeps the step defined when nearly all days are outliers.
    magnitude = np.maximum(np.abs(residuals), HUBER_BEND)
    curvature = np.where(
        magnitude > HUBER_BEND, _OUTLIER_CURVATURE * HUBER_BEND / magnitude, 1.0
    )
    clipped_residuals = np.clip(residuals, -HUBER_BEND, HUBER_BEND)
    market_mean = np.average(market, weights=curvature)
    beta_step = (
        clipped_residuals
        @ (market - market_mean)
        / (curvature @ (market - market_mean) ** 2)
    )
    return (
        clipped_residuals.sum() / curvature.sum() - beta_step * market_mean,
        beta_step,
    )


def _line_search(residuals: np.ndarray, direction: np.ndarray) -> float:
    """Find the step size that minimises the loss along ``direction``, using its piecewise linear derivative."""

    def loss_derivative(step_size: float) -> float:
        return (
            -np.clip(residuals - step_size * direction, -HUBER_BEND, HUBER_BEND)
            @ direction
        )

    is_nonzero = direction != 0
    if not is_nonzero.any():
        return 0.0
    breakpoints = np.unique(
        [
            (residuals[is_nonzero] + bound) / direction[is_nonzero]
            for bound in (-HUBER_BEND, HUBER_BEND)
        ]
    )
    upper_index = bisect.bisect_left(breakpoints, 0.0, key=loss_derivative)
    bracket = breakpoints[max(upper_index - 1, 0) : upper_index + 1]
    return float(
        np.interp(0.0, [loss_derivative(step_size) for step_size in bracket], bracket)
    )


def robust_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Estimate each pair's outlier-robust alpha and beta against the benchmark's daily returns."""

    @F.pandas_udf("alpha double, beta double, loss double")
    def fit(market_returns: pd.Series, returns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(fit_huber, market_returns, returns), columns=["alpha", "beta", "loss"]
        )

    matched_df = daily_returns_with_benchmark(
        read_history(spark, data_dir), benchmark
    ).where(F.col("id") != benchmark)
    return (
        pack_returns(matched_df, MIN_DAYS, market="btc_return")
        .where(
            (F.array_min("returns") < F.array_max("returns"))
            & (F.array_min("market") < F.array_max("market"))
        )
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            "id",
            F.size("days").cast("bigint").alias("days"),
            fit("market", "returns").alias("fit"),
        )
        .select("id", "days", "fit.*")
    )
