"""Aggregates that return null instead of errors or floating-point noise when a series is constant or too short."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statistics equal to this many decimal places rank as ties, so summation order cannot affect rankings.
TIE_DECIMALS = 9


def has_variation(values: Column | str) -> Column:
    """Check whether at least two values differ. Unlike a variance merged across tasks, this is exact."""
    return F.min(values) < F.max(values)


def sample_stddev(values: Column | str) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly zero for a constant series."""
    return F.when(has_variation(values), F.stddev_samp(values)).when(
        F.count(values) > 1, 0.0
    )


def beta(asset_col: str, market_col: str) -> Column:
    """Compute beta (covariance / market variance) over rows where both returns are non-null."""
    y, x = _mask_incomplete_pairs(asset_col, market_col)
    # Compute the variance as a covariance so that the market's beta against itself is exactly one.
    return F.when(
        has_variation(y) & has_variation(x),
        F.try_divide(F.covar_pop(y, x), F.covar_pop(x, x)),
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over pairwise-complete rows. Spark's ``corr`` raises on a constant series."""
    x, y = _mask_incomplete_pairs(x_col, y_col)
    return F.when(
        has_variation(x) & has_variation(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def _mask_incomplete_pairs(x_col: str, y_col: str) -> tuple[Column, Column]:
    """Return both columns, each set to null wherever the other is null."""
    return F.when(F.col(y_col).isNotNull(), F.col(x_col)), F.when(
        F.col(x_col).isNotNull(), F.col(y_col)
    )
