"""Exponential smoothing over a pair's whole history, as a parallel prefix scan.

Each smoothed value depends on the previous one, which a window frame cannot express. The recurrence is linear, so a
block of values can be summarised by three numbers. Composing the summaries gives each block its exact initial level,
and all blocks are then smoothed in parallel.
"""

from collections.abc import Collection, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.operators.batches import array_columns, map_blocks, map_packed_blocks
from tickweave.operators.blocks import BLOCK, with_block
from tickweave.session import materialize

# Maximum number of values per packed block. Python processes one such block plus one Arrow batch at a time.
PACKED_ROWS = 10_000


def pack_blocks(rows: DataFrame, value: str) -> DataFrame:
    """Return one row per pair and time block, with ``timestamp`` and ``value`` as time-ordered arrays.

    Block boundaries are time-based and rely on estimated sizes, so long blocks are split again by exact row count.
    """

    def pack(blocks: pa.Table, positions: np.ndarray) -> pa.Table:
        return _pack_arrow_blocks(
            blocks.select(["id", BLOCK, "timestamp", value]),
            positions,
            ["timestamp", value],
        )

    schema = (
        f"id string, {BLOCK} bigint, timestamp array<timestamp>, {value} array<double>"
    )
    packed = map_blocks(
        with_block(rows).select("id", BLOCK, "timestamp", value),
        pack,
        schema,
        PACKED_ROWS,
    )
    return packed.withColumn(
        BLOCK, F.coalesce(F.unix_micros(F.col("timestamp")[0]), BLOCK)
    )


def _pack_arrow_blocks(
    blocks: pa.Table, positions: np.ndarray, array_cols: Collection[str]
) -> pa.Table:
    """Return one row per block, collecting ``array_cols`` into arrays and taking the first value of other columns."""
    offsets = np.append(np.flatnonzero(positions == 0), len(blocks))
    columns = [
        (
            pa.ListArray.from_arrays(offsets, column.combine_chunks())
            if name in array_cols
            else column.take(offsets[:-1])
        )
        for name, column in zip(blocks.column_names, blocks.columns, strict=True)
    ]
    return pa.table(columns, blocks.column_names)


def with_exponential_smoothing(
    packed: DataFrame, smoothing_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """For each ``name: (value_col, alpha)``, replace the initial level in column ``name`` with a smoothed array.

    Each element of ``value_col`` updates the level by ``alpha * (element - level)``. All arrays in a row must be
    non-empty and have the same length.
    """
    columns = packed.columns
    array_cols = [*array_columns(packed), *smoothing_specs]

    def smooth(blocks: pa.Table, positions: np.ndarray) -> pa.Table:
        block_starts = np.flatnonzero(positions == 0)
        seed_indices = block_starts + np.arange(len(block_starts))
        smoothed = {name: blocks[name] for name in columns}
        for name, (value_col, alpha) in smoothing_specs.items():
            seeded = np.insert(
                blocks[value_col].to_numpy(),
                block_starts,
                blocks[name].to_numpy()[block_starts],
            )
            smoothed[name] = pa.array(
                np.delete(_smooth_runs(seeded, seed_indices, alpha), seed_indices),
                from_pandas=True,
            )
        return _pack_arrow_blocks(pa.table(smoothed), positions, array_cols)

    dtypes = {**dict(packed.dtypes), **dict.fromkeys(smoothing_specs, "array<double>")}
    return map_packed_blocks(
        packed, smooth, ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    )


def _smooth_runs(
    values: np.ndarray, seed_indices: np.ndarray, alpha: float
) -> np.ndarray:
    """Smooth concatenated runs from their initial levels at ``seed_indices``, doubling the scan stride each pass."""
    levels = alpha * values
    decay = np.full(len(values), 1 - alpha)
    levels[seed_indices], decay[seed_indices] = values[seed_indices], 0
    stride = 1
    while decay.any():
        levels[stride:] += decay[stride:] * levels[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    # Apply the recurrence directly for the last step so that a level equal to its input stays exactly unchanged.
    previous_levels = np.roll(levels, 1)
    return previous_levels + alpha * (values - previous_levels)


def with_exponential_averages(
    blocks: DataFrame, value: str, weights: Mapping[str, float]
) -> DataFrame:
    """Add one array per ``name: alpha`` to packed blocks: the full-history exponential moving average of ``value``."""
    blocks, values = materialize(blocks), F.col(value)
    summaries = blocks.select(
        "id",
        BLOCK,
        *(_block_summary(values, alpha).alias(name) for name, alpha in weights.items()),
    )
    start_levels = reduce(_compute_block_start_levels, weights, summaries)
    smoothing_specs = {name: (value, alpha) for name, alpha in weights.items()}
    return with_exponential_smoothing(
        blocks.join(start_levels, ["id", BLOCK]), smoothing_specs
    )


def _block_summary(values: Column, alpha: float) -> Column:
    """Return a block's first value, its final level when seeded with that value, and the seed's decay factor."""
    return F.struct(
        values[0].alias("first"),
        F.aggregate(
            values, values[0], lambda level, x: level + alpha * (x - level)
        ).alias("end"),
        F.pow(F.lit(1 - alpha), F.size(values)).alias("memory"),
    )


def _compute_block_start_levels(summaries: DataFrame, name: str) -> DataFrame:
    """Replace each block's summary in column ``name`` with the block's initial level.

    A block whose decay factor underflows to zero starts a new chain, which keeps chains short for dense series.
    """
    summary = F.col(name)
    series_window = Window.partitionBy("id").orderBy(BLOCK)
    chain_window = Window.partitionBy("id", "_chain").orderBy(BLOCK)
    end_level = F.aggregate(
        F.collect_list(summary).over(chain_window),
        F.first(summary["first"]).over(chain_window),
        lambda level, block: block["end"] + block["memory"] * (level - block["first"]),
    )
    return (
        summaries.withColumn(
            "_chain", F.count_if(summary["memory"] == 0).over(series_window)
        )
        .withColumn("_end", end_level)
        .withColumn(
            name, F.coalesce(F.lag("_end").over(series_window), summary["first"])
        )
        .drop("_chain", "_end")
    )
