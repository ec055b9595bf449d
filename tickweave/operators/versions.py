"""Deduplication of rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return, per key, the ``order`` columns of the row that sorts highest by those columns. Nulls sort lowest.

    Additional ``aggregates`` are computed over all rows of the key. This uses an aggregation rather than a ranking
    window, so duplicates are reduced map-side before the shuffle, however many a key has.
    """
    return (
        rows.groupBy(*key)
        .agg(
            F.max(F.struct(*order)).alias("_kept"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .select(*key, "_kept.*", *aggregates)
    )
