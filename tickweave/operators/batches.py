"""Apply vectorised functions to time series blocks, many blocks per call.

``applyInArrow`` calls Python once per group, and that overhead dominates when most blocks hold a few hundred rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickweave.operators.blocks import BLOCK, block_window

_BLOCK_POSITION = "_place"

BlockFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_blocks(
    blocked: DataFrame,
    func: BlockFunction,
    schema: StructType | str,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``func`` to rows that have the column :data:`tickweave.operators.blocks.BLOCK`.

    Each call receives concatenated complete blocks, each in time order, and each row's zero-based position in its
    block. Blocks with more than ``max_rows`` rows are split into smaller ones.
    """
    # Only the window forces adaptive execution to keep a block in one partition; an earlier repartition does not.
    position = F.row_number().over(block_window()) - 1
    numbered = blocked.withColumn(
        _BLOCK_POSITION, position % max_rows if max_rows else position
    )
    return _map_numbered_rows(
        numbered.sortWithinPartitions("id", BLOCK, "timestamp"), func, schema
    )


def map_packed_blocks(
    packed: DataFrame, func: BlockFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` as in :func:`map_blocks` to blocks that are each packed into one row of equal-length arrays.

    The arrays are exploded before they reach Python. Spark sizes batches by row count, so a single batch of packed
    rows could hold an entire partition.
    """
    array_cols = array_columns(packed)
    scalar_cols = [name for name in packed.columns if name not in array_cols]
    numbered = packed.select(
        *scalar_cols,
        F.posexplode(F.arrays_zip(*array_cols)).alias(_BLOCK_POSITION, "_element")
    )
    return _map_numbered_rows(
        numbered.select(*scalar_cols, _BLOCK_POSITION, "_element.*"), func, schema
    )


def array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array-typed columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def _map_numbered_rows(
    numbered: DataFrame, func: BlockFunction, schema: StructType | str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _align_batches_to_blocks(batches):
            yield from func(blocks, blocks[_BLOCK_POSITION].to_numpy()).to_batches()

    return numbered.mapInArrow(map_partition, schema)


def _align_batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that end on block boundaries."""
    pending = []
    for batch in batches:
        last_block_start = len(batch) - 1 - batch[_BLOCK_POSITION][-1].as_py()
        if last_block_start > 0 or (last_block_start == 0 and pending):
            yield pa.Table.from_batches([*pending, batch[:last_block_start]])
            pending = [batch[last_block_start:]]
        else:
            pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)
