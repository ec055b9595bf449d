"""Row numbering within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.session import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows sorted by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes small limits below the shuffle. Above its window group limit threshold it would sort a whole group in
    one task, so larger limits use :func:`with_global_row_numbers`.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        numbered = with_global_row_numbers(
            df, [*group_cols, *order_by], {rank_col: group_cols}
        )
    return numbered.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def with_global_row_numbers(
    df: DataFrame, order_by: Order, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a one-based row number, sorted by ``order_by``, for each ``column name: group columns`` in ``rank_specs``.

    Rows are range-partitioned into roughly equal sizes. A row's number is its local row number plus its group's row
    count in earlier partitions, so no task needs to hold a whole group. ``order_by`` must not produce ties.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them stable across multiple reads.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_window = Window.partitionBy("_slice", "_group").orderBy(*order_by)
    numbered = partitioned
    for rank_col, group_cols in rank_specs.items():
        # Wrap the group columns in a struct to make the join null-safe.
        group_key = F.struct(*group_cols)
        offsets = (
            partitioned.groupBy("_slice", group_key.alias("_group"))
            .count()
            .select(
                "_slice",
                "_group",
                F.coalesce(F.sum("count").over(offset_window), F.lit(0)).alias(
                    "_offset"
                ),
            )
        )
        numbered = (
            numbered.withColumn("_group", group_key)
            .join(offsets, ["_slice", "_group"])
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(local_window))
            .drop("_group", "_offset")
        )
    return numbered.drop("_slice")
