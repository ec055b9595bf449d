"""Join helpers for large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32

# For hot keys, the target number of rows per salt is 1 / SHARES of all rows, but at least SMALLEST_SHARE.
SHARES = 20_000
SMALLEST_SHARE = 128

# About 64 MB for rows of a few fixed-width columns; nearly four years of one pair's one-minute candles.
BROADCAST_ROWS = 2_000_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the broadcast threshold."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if a narrow input of at most ``row_count`` rows fits, otherwise a sort-merge join."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows.hint("merge")


def compute_key_ranges(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by the leading ``key`` columns and aggregate the last into a ``low``/``high`` struct of the same name."""
    *group_cols, range_col = key
    return rows.groupBy(*group_cols).agg(
        F.struct(F.min(range_col).alias("low"), F.max(range_col).alias("high")).alias(
            range_col
        )
    )


def filter_by_key_ranges(rows: DataFrame, key_ranges: DataFrame, how: str) -> DataFrame:
    """Return the ``rows`` inside (``left_semi``) or outside (``left_anti``) the given key ranges.

    ``key_ranges`` comes from :func:`compute_key_ranges` and must be small enough to broadcast.
    """
    *group_cols, range_col = key_ranges.columns
    key_range = F.col("_span")
    key_conditions = [F.col(name).eqNullSafe(key_range[name]) for name in group_cols]
    in_range = F.col(range_col).between(
        key_range[range_col]["low"], key_range[range_col]["high"]
    )
    return rows.join(
        F.broadcast(key_ranges.select(F.struct("*").alias("_span"))),
        [*key_conditions, in_range],
        how,
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, salting the join key with a hash of the ``spread_by`` column."""
    salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys with a hash of the ``spread_by`` column.

    Only lookup rows for hot keys are replicated. ``rows`` is scanned three times, so it should be materialized.
    """
    rows_per_salt = max(rows.count() / SHARES, SMALLEST_SHARE)
    salt_counts = rows.groupBy(on).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    # Safe to broadcast: fewer than SHARES keys can exceed rows_per_salt.
    hot_keys = F.broadcast(salt_counts.filter(F.col("_salts") > 1))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [on, "_salt"], how)
        .drop("_salt")
    )
