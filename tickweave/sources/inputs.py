"""Readers for input tables, stored in a directory as ``<name>.parquet`` or, in warehouse layout, as ``<name>``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.session import table_settings, repartition_small_scan
from tickweave.sources.files import exists
from tickweave.sources.topics import FolderTopic


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`tickweave.schemas.INPUTS` with its declared schema."""
    with table_settings(spark):
        return spark.read.schema(schemas.INPUTS[table_name]).parquet(
            table_path(spark, data_dir, table_name)
        )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored candles without deduplication."""
    return read_input(spark, data_dir, "historical_data")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored product snapshots without deduplication."""
    return read_input(spark, data_dir, "market_data")


def read_payloads(
    spark: SparkSession, data_dir: str, table_name: str, since: datetime | None = None
) -> DataFrame:
    """Read a table of JSON bodies or messages, repartitioning if needed to parallelize parsing.

    For landed tables, ``since`` selects the runs that started at or after that time.
    """
    df = read_input(spark, data_dir, table_name)
    return repartition_small_scan(
        df.filter(F.col("run_time") >= since) if since else df
    )


def input_topic(spark: SparkSession, data_dir: str, table_name: str) -> FolderTopic:
    """Wrap a message table as a topic that can be streamed from the beginning."""
    return FolderTopic(table_name, table_path(spark, data_dir, table_name))


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve the path of a table in ``data_dir``."""
    for path in (f"{data_dir}/{table_name}.parquet", f"{data_dir}/{table_name}"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"There is no table {table_name} in {data_dir}")
