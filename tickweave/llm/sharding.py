"""Assign rows to contiguous shards of nearly equal size using a global prefix sum. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.session import materialize

_SHARD_COLUMNS = ("shard", "slot", "byte_offset")


def assign_shards(
    df: DataFrame, order_by: str, size: Column, num_shards: int
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards`` - 1), and the row's ``slot`` and ``byte_offset`` in it, both gapless from 0.

    Rows are sorted by ``order_by``, the total byte range is split evenly, and each row goes to the shard containing its
    midpoint, so a shard's size is within one row's size of the mean. Each task processes a single range partition: the
    partition totals provide its starting offset, and the running sum continues from there.

    Null keys sort first. Ties are broken by size, then input order. Rows with equal keys or texts may be split across
    shards, and each duplicate row gets its own slot. A null or negative size counts as 0. Shards can be empty if there
    are too few rows or a row is larger than a shard, and empty input returns no rows. All columns are preserved, except
    that existing columns with the three output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    partitioned = _range_partition(df, order_by, size)
    running_window = (
        Window.partitionBy("range")
        .orderBy("key", "size", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use decimals so that twice the midpoint times the number of shards is exact for any corpus size.
    doubled_midpoint = (2 * F.col("start") + F.col("size")).cast("decimal(20,0)")
    shard_index = F.call_function(
        "div", doubled_midpoint * num_shards, 2 * F.greatest("total", F.lit(1))
    )
    sharded = (
        partitioned.join(F.broadcast(_compute_partition_offsets(partitioned)), "range")
        .withColumn(
            "start",
            F.col("bytes_before") + F.sum("size").over(running_window) - F.col("size"),
        )
        .withColumn(
            "number", F.col("rows_before") + F.row_number().over(running_window)
        )
        .withColumn("shard", F.least(shard_index, F.lit(num_shards - 1)).cast("int"))
    )
    shard_starts = sharded.groupBy("shard").agg(
        F.min("number").alias("first_number"), F.min("start").alias("first_start")
    )
    return (
        sharded.join(F.broadcast(shard_starts), "shard")
        .withColumn("slot", F.col("number") - F.col("first_number"))
        .withColumn("byte_offset", F.col("start") - F.col("first_start"))
        .select("row.*", *_SHARD_COLUMNS)
    )


def _range_partition(df: DataFrame, order_by: str, size: Column) -> DataFrame:
    """Range-partition the rows, materialising tiebreakers and partition ids so task retries cannot change them."""
    keyed = df.select(
        F.struct("*").dropFields(*_SHARD_COLUMNS).alias("row"),
        F.col(order_by).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("tie"),
    )
    partitioned = materialize(keyed).repartitionByRange("key", "size", "tie")
    return materialize(partitioned.withColumn("range", F.spark_partition_id()))


def _compute_partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return one row per partition with the byte and row counts of all preceding partitions, and the total bytes."""
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy("range")
    return totals.select(
        "range",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
