"""Window functions over each pair's time series, without sending a whole series to one task.

Blocks are processed in parallel, and only data that crosses a block boundary is shuffled by pair.
The input has one row per ``id`` and ``timestamp``. Every function preserves the block column and the partitioning, so
chained calls shuffle the rows only once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickweave.functions.times import shifted
from tickweave.operators.blocks import (
    BLOCK,
    block_window,
    repartition_by_block,
    with_block,
    with_sized_block,
)

IS_HALO = "_guest"

WindowColumnsBuilder = Callable[[WindowSpec], Mapping[str, Column]]


def with_series_windows(
    df: DataFrame,
    build_columns: WindowColumnsBuilder,
    *,
    before: int = 0,
    after: int = 0
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding and ``after`` following rows of a pair's series.

    ``build_columns`` receives the time-ordered window and returns the new columns by name.
    """
    windowed = with_halo_rows(df, before=before, after=after).withColumns(
        dict(build_columns(block_window()))
    )
    return windowed.filter(~F.col(IS_HALO)).drop(IS_HALO)


def with_halo_rows(df: DataFrame, *, before: int = 0, after: int = 0) -> DataFrame:
    """Pad each block with copies of the ``before`` preceding and ``after`` following rows, regardless of time gaps.

    These halo rows are flagged by :data:`IS_HALO` and co-partitioned with the block, so windows need no extra shuffle.
    """
    blocked = repartition_by_block(df)
    padded = blocked.withColumn(IS_HALO, F.lit(False))
    for halo_size, direction in ((before, 1), (after, -1)):
        if halo_size:
            halo_rows = repartition_by_block(
                _replicate_boundary_rows(blocked, halo_size, direction)
            )
            padded = padded.unionByName(halo_rows.withColumn(IS_HALO, F.lit(True)))
    return padded


def _replicate_boundary_rows(
    blocked: DataFrame, halo_size: int, direction: int
) -> DataFrame:
    """Replicate each row to all other blocks within ``halo_size`` rows of it, forwards (1) or backwards (-1).

    Only the ``halo_size`` rows at a block's boundary can qualify, and they suffice to determine the target blocks.
    """
    sort_key = F.unix_micros("timestamp") * direction
    if halo_size == 1:
        value_cols = (name for name in blocked.columns if name not in ("id", BLOCK))
        boundary_rows = blocked.groupBy("id", BLOCK).agg(
            *(F.max_by(name, sort_key).alias(name) for name in value_cols)
        )
    else:
        boundary_rank = F.row_number().over(
            Window.partitionBy("id", BLOCK).orderBy(sort_key.desc())
        )
        boundary_rows = blocked.withColumn("_from_edge", boundary_rank).filter(
            F.col("_from_edge") <= halo_size
        )
    target_blocks = F.collect_set(BLOCK).over(
        Window.partitionBy("id").orderBy(sort_key).rowsBetween(1, halo_size)
    )
    return (
        boundary_rows.withColumn("_reached", target_blocks)
        .withColumn(BLOCK, F.explode(F.array_remove("_reached", F.col(BLOCK))))
        .select(*blocked.columns)
    )


def propagate_across_blocks(
    df: DataFrame, block_aggs: Mapping[str, Column], build_columns: WindowColumnsBuilder
) -> DataFrame:
    """Add columns derived from a pair's other blocks, for window frames that span the whole history.

    Each block is aggregated with ``block_aggs``. ``build_columns`` receives a time-ordered window over a pair's block
    summaries. Its columns are joined back to the rows, where a per-block window can complete a running aggregate.
    """
    summaries = (
        with_block(df)
        .groupBy("id", BLOCK)
        .agg(*(expr.alias(name) for name, expr in block_aggs.items()))
    )
    window_cols = build_columns(Window.partitionBy("id").orderBy(BLOCK))
    return repartition_by_block(df).join(
        summaries.withColumns(dict(window_cols)).select("id", BLOCK, *window_cols),
        ["id", BLOCK],
    )


def with_series_position(df: DataFrame) -> DataFrame:
    """Add ``row_num``, the one-based row number per pair in time order, and ``series_rows``, the pair's row count."""

    def build_row_counts(window: WindowSpec) -> dict[str, Column]:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "_earlier": F.sum("_rows").over(window) - F.col("_rows"),
            "series_rows": F.sum("_rows").over(unbounded_window),
        }

    # Reference every column; otherwise column pruning would give the count its own scan and shuffles.
    has_nulls = F.greatest(*(F.col(name).isNull() for name in df.columns))
    return (
        propagate_across_blocks(
            df,
            {"_rows": F.count_if(has_nulls) + F.count_if(~has_nulls)},
            build_row_counts,
        )
        .withColumn("row_num", F.col("_earlier") + F.row_number().over(block_window()))
        .drop("_earlier")
    )


def asof_join(
    df: DataFrame, series: DataFrame, time_col: str, max_age_seconds: int
) -> DataFrame:
    """Add a ``match`` struct: the pair's latest ``series`` row at or up to ``max_age_seconds`` before ``time_col``.

    Both sides are unioned and sorted within blocks, so each row is compared with at most one candidate.
    """
    right = series.select("id", "timestamp", F.struct("*").alias("match"))
    left = df.select(
        "id", F.col(time_col).alias("timestamp"), F.struct("*").alias("ask")
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    propagated = propagate_across_blocks(
        with_sized_block(combined, combined),
        {"closing": F.max_by("match", "match.timestamp")},
        lambda window: {
            "earlier": F.last("closing", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
        },
    )
    right_first_window = Window.partitionBy("id", BLOCK).orderBy(
        "timestamp", F.isnull("match")
    )
    latest_match = F.coalesce(F.last("match", True).over(right_first_window), "earlier")
    within_tolerance = F.col("match.timestamp") >= shifted(
        "timestamp", -max_age_seconds
    )
    joined = propagated.withColumn("match", latest_match).filter(
        F.col("ask").isNotNull()
    )
    return joined.select(
        "ask.*", F.when(within_tolerance, F.col("match")).alias("match")
    )


def mark_periods_to_read(
    periods: DataFrame, period_col: str, halo_size: int
) -> DataFrame:
    """Flag the days or weeks of a stored series needed to recompute a rolling metric after new rows arrive.

    ``periods`` has one row per ``id`` and ``period_col``, with a ``touched`` flag and a count of stored ``rows``,
    which may be an underestimate. ``in_reach`` is true for touched periods and for those that may contain the
    ``halo_size`` rows before or after one.
    """
    asc_window = Window.partitionBy("id").orderBy(period_col)
    desc_window = Window.partitionBy("id").orderBy(F.desc(period_col))
    is_touched = F.col("touched")
    end_offset = F.col("_end")
    start_offset = end_offset - F.col("rows")
    rows_since_touched = start_offset - F.max(F.when(is_touched, end_offset)).over(
        asc_window
    )
    rows_until_touched = (
        F.min(F.when(is_touched, start_offset)).over(desc_window) - end_offset
    )
    return (
        periods.withColumn("_end", F.sum("rows").over(asc_window))
        .withColumn(
            "in_reach",
            is_touched | (F.least(rows_since_touched, rows_until_touched) < halo_size),
        )
        .drop("_end")
    )
