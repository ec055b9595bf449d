"""Warehouse table creation and initial load."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import run_concurrently
from tickweave.sources.inputs import read_input
from tickweave.sources.tables import (
    HISTORICAL_DATA,
    INITIAL_LOAD,
    MARKET_DATA,
    AppendOnlyTable,
    TableSpec,
)
from tickweave.sources.warehouse import Warehouse

TABLES = (MARKET_DATA, HISTORICAL_DATA)


def create_tables(warehouse: Warehouse) -> list[AppendOnlyTable]:
    """Create the snapshot and candle tables if they do not exist. Existing rows are never modified."""
    return [AppendOnlyTable(warehouse, spec) for spec in TABLES]


def import_table(
    warehouse: Warehouse, spec: TableSpec, data_dir: str
) -> AppendOnlyTable:
    """Load the input table named by ``spec`` into the warehouse. Re-running appends only missing data."""
    table = AppendOnlyTable(warehouse, spec)
    table.append(read_input(warehouse.spark, data_dir, spec.name), INITIAL_LOAD)
    return table


def describe_partitions(table: AppendOnlyTable) -> DataFrame:
    """Return the row count, distinct pair count and latest ingestion time for each date partition of a table."""
    return (
        table.read()
        .groupBy(F.lit(table.spec.name).alias("table_name"), "partition_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("pair_count"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
    )


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and load both warehouse tables, re-run table creation, and return their partition statistics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark, *(partial(import_table, warehouse, spec, data_dir) for spec in TABLES)
    )
    return reduce(
        DataFrame.unionByName, map(describe_partitions, create_tables(warehouse))
    )
