"""The warehouse: a database of Parquet tables in Spark's catalog."""

import uuid
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tickweave.defaults import DATASET, ID_BUCKETS
from tickweave.session import run_concurrently, table_settings
from tickweave.sources.files import qualify_path, new_scratch_path, read_counter


class Warehouse:
    """A dataset whose tables and streaming checkpoints are stored under one directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: str = DATASET,
        id_buckets: int = ID_BUCKETS,
    ):
        self.spark = spark
        self.dataset = dataset
        self._wanted_buckets = id_buckets
        self.folder = qualify_path(spark, f"{root}/{dataset}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{dataset}` LOCATION {{folder}}",
            folder=self.folder,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared scratch directory, for runs that do not specify one."""
        return cls(spark, new_scratch_path(spark), f"{DATASET}_{uuid.uuid4().hex}")

    @cached_property
    def id_buckets(self) -> int:
        """The number of hash buckets for pair IDs. Persisted on first use and fixed for the dataset after that."""
        return read_counter(
            self.spark, f"{self.folder}/_id_buckets", self._wanted_buckets
        )

    def qualified(self, table_name: str) -> str:
        """Return the fully qualified table name."""
        return f"`{self.dataset}`.`{table_name}`"

    def overwrite(self, table_name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table's data and schema without a shuffle, and return its new contents."""
        with table_settings(self.spark):
            df.write.saveAsTable(
                self.qualified(table_name),
                "parquet",
                "overwrite",
                path=f"{self.folder}/{table_name}",
            )
        return self.spark.table(self.qualified(table_name))

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`overwrite` for several tables concurrently."""
        results = run_concurrently(
            self.spark,
            *(partial(self.overwrite, name, df) for name, df in tables.items()),
        )
        return dict(zip(tables, results, strict=True))

    def read_result(self, table_name: str) -> DataFrame:
        """Read a table written by :meth:`overwrite` in this run or an earlier one."""
        return self.spark.read.parquet(f"{self.folder}/{table_name}")
