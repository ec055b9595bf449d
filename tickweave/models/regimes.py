"""Low-volatility (``calm``) and high-volatility (``stormy``) market regimes, and per-pair performance in each.

Spark aggregates all returns into a daily stress score, which measures how far the pairs' absolute returns exceed their
usual levels. A two-state hidden Markov model is fitted to that series. It learns both the emission distributions and
regime persistence, so a single volatile day is not treated as a regime change.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.statistics import sample_stddev
from tickweave.models.forecast import MOVE_FLOOR
from tickweave.prices.daily import daily_returns
from tickweave.session import materialize
from tickweave.sources.inputs import read_history

_MAX_STEPS = 100_000
_SETTLED = 1e-6
_MIN_VARIANCE = 1e-6

# Pseudocounts added to the observed transitions, encoding a prior that regimes last for weeks.
_PRIOR_TRANSITIONS = np.array([[20.0, 1.0], [1.0, 20.0]])


def compute_daily_stress(returns: DataFrame) -> DataFrame:
    """Compute each day's count of ``pairs`` and its ``stress``: the average log move after demeaning per pair."""
    log_move = F.log(F.abs("daily_return") + MOVE_FLOOR)
    excess_df = returns.withColumn(
        "excess", log_move - F.avg(log_move).over(Window.partitionBy("id"))
    )
    return excess_df.groupBy("day").agg(
        F.count("*").alias("pairs"), F.avg("excess").alias("stress")
    )


def estimate_storm_probabilities(stress: np.ndarray) -> np.ndarray:
    """Fit a two-state HMM by expectation-maximisation and return each day's probability of the high-stress state."""
    if len(stress) < 2 or stress.var() < _MIN_VARIANCE:
        return np.zeros(len(stress))
    means = stress.mean() + stress.std() * np.array([-1.0, 1.0])
    variance = stress.var()
    transition_counts = np.zeros((2, 2))
    for _ in range(_MAX_STEPS):
        smoothed_counts = transition_counts + _PRIOR_TRANSITIONS
        neg_log_likelihood = (stress[:, None] - means) ** 2 / (2 * variance)
        emissions = np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        posteriors, transition_counts = _forward_backward(
            emissions, smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        prev_means = means
        means = stress @ posteriors / posteriors.sum(axis=0)
        variance = max(
            (posteriors * (stress[:, None] - means) ** 2).sum() / len(stress),
            _MIN_VARIANCE,
        )
        if np.abs(means - prev_means).max() < _SETTLED:
            return posteriors[:, means.argmax()]
    raise ArithmeticError(f"The phases did not settle in {_MAX_STEPS} steps")


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities and the expected transition counts."""
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for day in range(1, len(emissions)):
        forward[day] *= forward[day - 1] @ transitions
        forward[day] /= forward[day].sum()
    for day in reversed(range(len(emissions) - 1)):
        backward[day] = transitions @ (emissions[day + 1] * backward[day + 1])
        backward[day] /= backward[day].sum()
    posteriors = forward * backward
    joint_probs = (
        forward[:-1, :, None] * transitions * (emissions * backward)[1:, None, :]
    )
    return posteriors / posteriors.sum(axis=1, keepdims=True), (
        joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def build_regime_calendar(returns: DataFrame) -> DataFrame:
    """Return one row per day with its ``stress``, ``storm_probability`` and ``regime``."""
    daily_stress = compute_daily_stress(returns).toArrow().sort_by("day")
    probabilities = pa.array(
        estimate_storm_probabilities(daily_stress["stress"].to_numpy())
    )
    calendar_df = returns.sparkSession.createDataFrame(
        daily_stress.append_column("storm_probability", probabilities)
    )
    return calendar_df.withColumn(
        "regime", F.when(F.col("storm_probability") > 0.5, "stormy").otherwise("calm")
    )


def market_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's market regime, stress score and probability of the high-volatility regime."""
    return build_regime_calendar(daily_returns(read_history(spark, data_dir)))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pair's performance by market regime and flag the regime in which it performs better.

    ``daily_growth`` is the geometric mean return, so a bad tick and its correction cancel out. ``suits_better``
    flags the regime with the higher growth, and is null for pairs observed in only one regime.
    """
    returns = materialize(daily_returns(read_history(spark, data_dir)))
    pair_window = Window.partitionBy("id")
    has_higher_growth = F.col("daily_growth") > F.min("daily_growth").over(pair_window)
    return (
        returns.join(F.broadcast(build_regime_calendar(returns)), "day")
        .groupBy("id", "regime")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("daily_return") > 0).alias("days_gained"),
            F.avg("daily_return").alias("mean_return"),
            F.expm1(F.avg(F.log1p("daily_return"))).alias("daily_growth"),
            sample_stddev("daily_return").alias("volatility"),
        )
        .withColumn(
            "suits_better",
            F.when(F.count("*").over(pair_window) > 1, has_higher_growth),
        )
    )
