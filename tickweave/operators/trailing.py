"""Standard deviation, correlation and beta over long trailing windows of each pair's series.

Spark re-aggregates a sliding window frame for every row. That is fine for short frames, but a month of one-minute
candles is 43,200 rows. Instead, Spark partitions the series into sorted blocks, each padded with the preceding rows
(halo rows), and :func:`tickweave.operators.moments.sliding_moments` aggregates the frames of whole Arrow batches.

The input has one row per ``id`` and ``timestamp``. All its columns pass through Arrow, so callers should prune first.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.numbers import floor_divide
from tickweave.functions.statistics import has_variation
from tickweave.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    time_bucket_index,
    shifted,
    utc_date,
)
from tickweave.operators.batches import map_blocks
from tickweave.operators.blocks import BLOCK, BLOCK_SECONDS, find_oversized_blocks
from tickweave.operators.joins import broadcast_if_small
from tickweave.operators.moments import Moments, Points, sliding_moments
from tickweave.operators.series import IS_HALO, with_halo_rows

# Each slice of a day receives a summary of every other slice, so finer slices would only replace rows with summaries.
MAX_SLICES = 1440


class TrailingMetric(NamedTuple):
    """A ``statistic`` of ``columns``, computed over the current row and the preceding ``span`` rows or days."""

    statistic: Callable[[Moments], np.ndarray]
    columns: tuple[str, ...]
    span: int


def over_trailing_rows(
    rows: DataFrame, figures: Mapping[str, TrailingMetric]
) -> DataFrame:
    """Add trailing metrics whose spans are measured in rows. An existing block column is preserved."""
    return _compute_trailing_metrics(
        with_halo_rows(rows, before=_longest(figures)),
        rows.columns,
        figures,
        by_time=False,
    )


def over_trailing_days(
    rows: DataFrame,
    figures: Mapping[str, TrailingMetric],
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Add trailing metrics whose spans are measured in days, with both bounds inclusive.

    If the source ``deliveries`` are provided, skewed pairs whose window is too large for one task are split further.
    """
    rows = rows.drop(BLOCK)
    oversized_blocks = None if deliveries is None else find_oversized_blocks(deliveries)
    base_rows = rows.withColumns({"_slice": F.lit(0), IS_HALO: F.lit(False)})
    lookback = _longest(figures) * DAY
    width = BLOCK_SECONDS + lookback
    own_block = time_bucket_index("timestamp", width)
    last_block = time_bucket_index(shifted("timestamp", lookback), width)
    rows_with_halo = (
        (
            base_rows
            if oversized_blocks is None
            else _slice_by_time_of_day(base_rows, figures, oversized_blocks)
        )
        .withColumn(BLOCK, F.explode(F.sequence(own_block, last_block)))
        .withColumn(IS_HALO, F.col(IS_HALO) | (F.col(BLOCK) != own_block))
        .withColumn(BLOCK, F.col(BLOCK) * MAX_SLICES + F.col("_slice"))
    )
    return _compute_trailing_metrics(
        rows_with_halo.drop("_slice"), rows.columns, figures, by_time=True
    )


def _slice_by_time_of_day(
    rows: DataFrame, figures: Mapping[str, TrailingMetric], oversized_blocks: DataFrame
) -> DataFrame:
    """Assign rows of skewed pairs a time-of-day ``_slice`` and add daily summaries of the other slices as halo rows.

    A window of whole days starts and ends at the same time of day. Its bounds therefore fall within the current row's
    slice, and daily moments are sufficient for every other slice.
    """
    slice_counts = oversized_blocks.groupBy("id").agg(
        F.least(F.max("parts"), F.lit(MAX_SLICES)).alias("_slices")
    )
    time_of_day = F.pmod(F.unix_micros("timestamp"), F.lit(DAY * MICROS_PER_SECOND))
    num_slices = F.coalesce("_slices", F.lit(1))
    sliced = rows.join(
        broadcast_if_small(slice_counts, oversized_blocks.count()), "id", "left"
    ).withColumn(
        "_slice", floor_divide(time_of_day * num_slices, DAY * MICROS_PER_SECOND)
    )
    rows_with_halo = sliced
    for columns in {metric.columns for metric in figures.values()}:
        rows_with_halo = rows_with_halo.unionByName(
            _summarise_slices(sliced, columns), allowMissingColumns=True
        )
    return rows_with_halo.drop("_day", "_slices")


def _summarise_slices(sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments of ``columns`` per skewed pair, day and slice, replicated to the other slices as halo rows."""
    means = (
        F.when(has_variation(name), F.avg(name)).otherwise(F.min(name)).alias(name)
        for name in columns
    )
    scatter = (
        F.when(
            has_variation(first) & has_variation(second),
            F.covar_pop(first, second) * F.count("*"),
        ).alias(name)
        for name, (first, second) in _scatter_columns(columns).items()
    )
    return (
        sliced.dropna(subset=["_slices", *columns])
        .groupBy("id", utc_date("timestamp").alias("_day"), "_slice", "_slices")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.count("*").alias("_weight"),
            *means,
            *scatter,
        )
        .withColumn(
            "_slice",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), F.col("_slices") - 1), F.col("_slice")
                )
            ),
        )
        .withColumns({IS_HALO: F.lit(True), "_summary_of": F.lit(" ".join(columns))})
    )


def _scatter_columns(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {
        f"_scatter_{first}_{second}": (first, second)
        for first, second in product(columns, columns)
    }


def _longest(figures: Mapping[str, TrailingMetric]) -> int:
    spans = [metric.span for metric in figures.values()]
    if min(spans) < 0:
        raise ValueError("A trailing span cannot be negative")
    return max(spans)


def _compute_trailing_metrics(
    rows_with_halo: DataFrame,
    passthrough_columns: list[str],
    figures: Mapping[str, TrailingMetric],
    by_time: bool,
) -> DataFrame:
    """Compute the metrics on blocks padded with halo rows, then drop the halo rows."""
    span_unit = DAY * MICROS_PER_SECOND if by_time else 1

    def compute_batch(blocks: pa.Table, row_offsets: np.ndarray) -> pa.Table:
        positions = (
            blocks["timestamp"].cast(pa.int64()).to_numpy() if by_time else row_offsets
        )
        result = blocks.select(passthrough_columns)
        moments = {}
        for name, (statistic, columns, span) in figures.items():
            if (columns, span) not in moments:
                moments[columns, span] = sliding_moments(
                    _to_points(blocks, columns),
                    positions,
                    row_offsets == 0,
                    span * span_unit,
                )
            result = result.append_column(
                name, pa.array(statistic(moments[columns, span]), from_pandas=True)
            )
        return result.filter(~blocks[IS_HALO].to_numpy())

    schema = rows_with_halo.select(
        *passthrough_columns,
        *(F.lit(None).cast("double").alias(name) for name in figures),
    ).schema
    return map_blocks(rows_with_halo, compute_batch, schema)


def _to_points(blocks: pa.Table, columns: Sequence[str]) -> Points:
    values = np.array([blocks[name].to_numpy() for name in columns])
    if "_summary_of" not in blocks.column_names:
        return Points(values)
    values[
        :,
        pc.not_equal(blocks["_summary_of"], " ".join(columns))
        .fill_null(False)
        .to_numpy(),
    ] = np.nan
    scatter = np.array(
        [blocks[name].fill_null(0).to_numpy() for name in _scatter_columns(columns)]
    )
    return Points(
        values,
        blocks["_weight"].fill_null(1).to_numpy(),
        scatter.reshape(len(columns), len(columns), -1),
    )
