"""Partitioned warehouse tables with four write strategies, all safe to retry after a failure.

Each table supports one writer at a time. Partitions are named by directory, e.g. ``month=2024-01-01/id_bucket=3``.
"""

import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickweave import schemas
from tickweave.operators.joins import (
    fits_broadcast,
    filter_by_key_ranges,
    compute_key_ranges,
)
from tickweave.operators.versions import deduplicate_by_key
from tickweave.session import session_settings, table_settings
from tickweave.sources.files import (
    count_glob_matches,
    is_flag_set,
    make_folder,
    increment_counter,
    drop_scratch_tables,
    set_flag,
    stash,
)
from tickweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_ID = "load_id"
VERSION = "version"

# Partition column derived from a hash of ``id``, so reading or writing a few pairs touches only a few files.
ID_BUCKET = "id_bucket"

BUSY_WRITERS = 4

# A changelog table partition is compacted once it has more files than this.
MAX_FILES = 32

# Files rewritten by an upsert are compacted if their average row count is below this threshold.
MIN_FILE_ROWS = 10_000

# Keep input splits small: write tasks sort the copied rows, which take several times their on-disk size in memory.
_COPY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker column for rows that are already clustered by partition and can be written without a shuffle.
_IN_PLACE = "_in_place"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout. ``partition_by`` is a comma-separated list of partition columns.

    Files are sorted by ``cluster_by``, falling back to ``key``. Adaptive query execution only splits large partitions
    across write tasks; if batches tend to be skewed towards one partition, set ``writers`` to split it up front.
    """

    name: str
    schema: str
    partition_by: str
    cluster_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    writers: int = 1


MARKET_DATA = TableSpec(
    "market_data",
    schemas.MARKET_DATA,
    "partition_date",
    ("base_currency", "quote_currency"),
)
HISTORICAL_DATA = TableSpec(
    "historical_data", schemas.HISTORICAL_DATA, "partition_date", ("id", "timestamp")
)


@dataclass(frozen=True)
class Load:
    """Identifies a batch of rows. Unless ``is_new`` is set, a previous attempt may have written some of them."""

    id: str
    is_new: bool = False

    def __post_init__(self):
        if not re.fullmatch(r"[\w-]+", self.id, re.ASCII):
            raise ValueError(f"The load id {self.id!r} cannot be part of a file's name")


INITIAL_LOAD = Load("initial")


class Table:
    """A partitioned table, created on initialisation if it does not exist."""

    bookkeeping: tuple[str, ...] = ()
    overwrite_mode = "dynamic"
    encoding: tuple[tuple[str, str], ...] = ()

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.qualified(spec.name)
        self.path = f"{warehouse.folder}/{spec.name}"
        self.schema = StructType.fromDDL(spec.schema)
        self._levels = spec.partition_by.split(", ")
        self.buckets = warehouse.id_buckets if ID_BUCKET in self._levels else 0
        self._columns = ", ".join(
            [
                spec.schema,
                *self.bookkeeping,
                *([f"{ID_BUCKET} int"] if self.buckets else []),
            ]
        )
        self._staged = f"{warehouse.folder}/_staged/{spec.name}"
        self._unfinished = f"{self._staged}.unfinished"
        if self.spark.catalog.tableExists(self.name):
            self.spark.catalog.refreshTable(self.name)
        else:
            self._create()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows with the declared schema, optionally limited to ``partitions``."""
        return self.current(self.stored(partitions)).select(*self.schema.names)

    def read_pairs(self, rows: DataFrame) -> DataFrame:
        """Read the current rows for the pairs in ``rows``, scanning only their buckets."""
        buckets = [
            bucket
            for (bucket,) in self._bucketed(rows).select(ID_BUCKET).distinct().collect()
        ]
        stored = self.spark.table(self.name).filter(F.col(ID_BUCKET).isin(buckets))
        return self.current(stored.join(rows.select("id"), "id", "left_semi")).select(
            *self.schema.names
        )

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all stored rows, including metadata columns, optionally limited to ``partitions``."""
        if partitions is not None:
            return self.spark.table(self.name).filter(
                self._partition_name().isin(list(partitions))
            )
        if self.is_empty():
            return self.spark.table(self.name)
        with table_settings(self.spark):
            return self.spark.read.schema(self._columns).parquet(self.path)

    def current(self, stored: DataFrame) -> DataFrame:
        """Return the rows in ``stored`` that are not superseded by another of its rows."""
        return stored

    def is_empty(self) -> bool:
        """Return True if the table has no partitions. Checks the directory without running a Spark job."""
        return not count_glob_matches(self.spark, f"{self.path}/{self._levels[0]}=*")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the partitions that ``rows`` belong to. Partitioning by date and fixed buckets keeps the list small."""
        partition_names = (
            self._bucketed(rows)
            .select(*self._levels)
            .distinct()
            .select(self._partition_name())
        )
        return [name for (name,) in partition_names.collect()]

    def recover(self) -> None:
        """Complete an interrupted rewrite. Writers must call this before reading the table."""
        if is_flag_set(self.spark, self._unfinished):
            with session_settings(self.spark, _COPY_SETTINGS):
                self._insert(self.spark.read.parquet(self._staged), overwrite=True)
            set_flag(self.spark, self._unfinished, False)

    def _partition_name(self) -> Column:
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
            for name in self._levels
        }
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        if not self.buckets or ID_BUCKET in rows.columns:
            return rows
        return rows.withColumn(
            ID_BUCKET, F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")
        )

    def _rewrite(self, rows: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        The rows are staged first to prevent data loss if the process crashes during the overwrite.
        """
        with table_settings(rows.sparkSession), session_settings(
            rows.sparkSession, _COPY_SETTINGS
        ):
            rows.write.mode("overwrite").options(**dict(self.encoding)).parquet(
                self._staged
            )
        set_flag(self.spark, self._unfinished, True)
        self.recover()

    def _insert(
        self, rows: DataFrame, overwrite: bool, written: Observation | None = None
    ) -> None:
        with table_settings(rows.sparkSession):
            self._arranged(rows, written).write.insertInto(self.name, overwrite)
        # A streaming query writes through its own session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _arranged(self, rows: DataFrame, written: Observation | None) -> DataFrame:
        """Distribute and sort rows for writing. ``written`` collects the ``rows`` and ``partitions`` metrics."""
        partition_cols = self._levels
        sort_cols = self.spec.cluster_by or self.spec.key
        output = self._bucketed(rows)
        if _IN_PLACE not in rows.columns:
            salt = F.pmod(
                F.xxhash64(*partition_cols, *sort_cols), F.lit(self.spec.writers)
            )
            output = output.withColumn("_writer", salt).hint(
                "rebalance", *partition_cols, "_writer"
            )
        output = output.select(
            *(
                name
                for name in StructType.fromDDL(self._columns).names
                if name not in partition_cols
            ),
            *partition_cols,
        )
        if written:
            partitions = F.collect_set(self._partition_name())
            output = output.observe(
                written, F.count("*").alias("rows"), partitions.alias("partitions")
            )
        return output.sortWithinPartitions(*partition_cols, *sort_cols)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*(self._checked(field) for field in self.schema))

    def _checked(self, field: StructField) -> Column:
        """Cast a column to its declared type and enforce NOT NULL, which Parquet tables do not check."""
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"{self.spec.name}.{field.name} is required")
            )
        return value.alias(field.name)

    def _create(self) -> None:
        make_folder(self.spark, self.path)
        encoding_options = "".join(
            f", '{name}' '{value}'" for name, value in self.encoding
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({self._columns})
            USING parquet OPTIONS (partitionOverwriteMode '{self.overwrite_mode}'{encoding_options})
            PARTITIONED BY ({self.spec.partition_by}) LOCATION {{path}}
            """,
            path=self.path,
        )
        if not self.is_empty():
            # Without a metastore, catalog metadata is lost between runs while the data files remain.
            self.spark.catalog.recoverPartitions(self.name)
        log.info("Registered table %s at %s", self.name, self.path)


class ResultTable(Table):
    """A table that is fully recomputed on every run."""

    overwrite_mode = "static"

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``rows`` and return its new contents."""
        self._insert(self._conform(rows), overwrite=True)
        return self.read()


class AppendOnlyTable(Table):
    """An append-only table. The load ID is encoded in the file names instead of being stored in an extra column."""

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        return (
            super()
            .stored(partitions)
            .withColumn(LOAD_ID, F.substring_index("_metadata.file_name", ".", 1))
        )

    def append(self, rows: DataFrame, load: Load) -> int:
        """Append a load idempotently and return the number of rows written. A retry writes only the missing rows."""
        rows = self._conform(rows)
        prefix = f"{load.id}.part"
        write_metrics = Observation()
        if (
            not load.is_new
            and not self.is_empty()
            and (partitions := self.partitions_of(rows))
        ):
            load_glob = f"{self.path}/{{{','.join(partitions)}}}/{prefix}-*"
            if count_glob_matches(self.spark, load_glob):
                # The previous attempt may have failed after writing its files but before registering the partitions.
                self._register(partitions)
                with table_settings(self.spark):
                    existing_rows = (
                        self.spark.read.schema(self._columns)
                        .option("basePath", self.path)
                        .parquet(load_glob)
                    )
                rows = rows.exceptAll(existing_rows.select(*rows.columns))
        writer = self._arranged(rows, write_metrics).write.option(
            "mapreduce.output.basename", prefix
        )
        with table_settings(rows.sparkSession):
            writer.parquet(self.path, "append", self._levels)
        self._register(write_metrics.get["partitions"])
        return write_metrics.get["rows"]

    def _register(self, partitions: Collection[str]) -> None:
        partition_specs = (
            re.sub("=([^/]*)", r"='\1'", name).replace("/", ", ") for name in partitions
        )
        clauses = " ".join(f"PARTITION ({spec})" for spec in partition_specs).replace(
            f"'{_NULL_PARTITION}'", "null"
        )
        if clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")


class KeyedTable(Table):
    """A copy-on-write table with one row per key. Reads are cheap, but updating a row rewrites its partition."""

    # Sorting by key keeps adjacent timestamps close, which suits Parquet v2's delta encoding.
    encoding = (("compression", "zstd"), ("parquet.writer.version", "v2"))

    def replace_partitions(self, rows: DataFrame, in_place: bool = False) -> None:
        """Overwrite the partitions that ``rows`` belong to, leaving the others untouched.

        Set ``in_place`` to skip the shuffle if the rows are already clustered by partition.
        """
        self.recover()
        rows = self._conform(rows)
        self._insert(
            rows.withColumn(_IN_PLACE, F.lit(True)) if in_place else rows,
            overwrite=True,
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Call ``merge_fn`` with the stored rows matched by key and ``rows``, and upsert new or changed results."""
        self.recover()
        if self.is_empty():
            self.replace_partitions(merge_fn(self.read().limit(0), rows))
        else:
            keys = rows.select(*self.spec.key).distinct()
            matched = self._conform(
                self.read(self.partitions_of(rows)).join(
                    keys, list(self.spec.key), "left_semi"
                )
            )
            self.upsert(self._conform(merge_fn(matched, rows)).exceptAll(matched))

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Partitions that receive only new keys are appended to instead of rewritten."""
        self.recover()
        key_cols = list(self.spec.key)
        changes = stash(self._bucketed(self._conform(rows)))
        affected_partitions = self.partitions_of(changes)
        row_id_cols = list(dict.fromkeys([*self._levels, *key_cols]))
        replaced = stash(
            self._with_keys_of(self.stored(affected_partitions), changes).select(
                *row_id_cols
            )
        )
        partitions_to_rewrite = self.partitions_of(replaced)
        needs_rewrite = self._partition_name().isin(partitions_to_rewrite)
        if partitions_to_rewrite:
            self._exchange(
                partitions_to_rewrite, replaced, changes.filter(needs_rewrite)
            )
        if len(affected_partitions) > len(partitions_to_rewrite):
            self._insert(changes.filter(~needs_rewrite), overwrite=False)
        drop_scratch_tables(changes, replaced)

    def _with_keys_of(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Semi-join ``stored`` to ``changes`` by key, pruning by key range where possible to reduce the shuffle."""
        key_cols = list(self.spec.key)
        partition_cols = [name for name in self._levels if name not in self.spec.key]
        key_ranges = compute_key_ranges(changes, [*partition_cols, *key_cols]).drop(
            *partition_cols
        )
        candidates = (
            filter_by_key_ranges(stored, key_ranges, "left_semi")
            if fits_broadcast(key_ranges.count())
            else stored
        )
        return candidates.join(changes, key_cols, "left_semi")

    def _exchange(
        self, partitions: Collection[str], replaced: DataFrame, changes: DataFrame
    ) -> None:
        """Rewrite ``partitions``, removing the ``replaced`` rows and adding ``changes``.

        Only stored rows within the replaced key ranges are shuffled; the rest are copied directly. Each such rewrite
        increases the file count, so once the files become small, all rows are shuffled to compact them.
        """
        stored = self.stored(partitions)
        key_ranges = compute_key_ranges(replaced, replaced.columns)
        file_count = count_glob_matches(
            self.spark, f"{self.path}/{{{','.join(partitions)}}}/part-*"
        )
        if stored.count() < file_count * MIN_FILE_ROWS or not fits_broadcast(
            key_ranges.count()
        ):
            self._rewrite(_exchanged(stored, replaced, changes))
        else:
            merged = stash(
                _exchanged(
                    filter_by_key_ranges(stored, key_ranges, "left_semi"),
                    replaced,
                    changes,
                )
            )
            self._rewrite(
                filter_by_key_ranges(stored, key_ranges, "left_anti")
                .withColumn(_IN_PLACE, F.lit(True))
                .unionByName(merged)
            )
            drop_scratch_tables(merged)


def _exchanged(stored: DataFrame, replaced: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``changes`` plus the ``stored`` rows whose partition and key are not in ``replaced``.

    A single range shuffle on those columns both co-locates each key's rows and clusters the output for writing.
    """
    row_id_cols = replaced.columns
    return (
        stored.unionByName(
            replaced.withColumn("_replaced", F.lit(True)), allowMissingColumns=True
        )
        .unionByName(changes.withColumn("_replaced", F.lit(False)))
        .repartitionByRange(*row_id_cols)
        .withColumn(
            "_replaced",
            F.coalesce(
                "_replaced",
                F.bool_or("_replaced").over(Window.partitionBy(*row_id_cols)),
            ),
        )
        .filter(~F.col("_replaced").eqNullSafe(True))
        .select(*stored.columns, F.lit(True).alias(_IN_PLACE))
    )


class ChangelogTable(Table):
    """A merge-on-read table for frequent small upserts, each of which writes only the incoming rows.

    Row versions are appended to ``<name>_changes``. The view ``<name>`` returns the latest version of each key by
    ``order``, which defaults to upsert order. Version numbers come from a counter in the warehouse, not a clock.
    """

    bookkeeping = (f"{VERSION} bigint",)

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, order: Sequence[str] = (VERSION,)
    ):
        super().__init__(warehouse, replace(spec, name=f"{spec.name}_changes"))
        self._order = list(order)
        self._versions = f"{warehouse.folder}/_versions/{spec.name}"
        self._written = set()
        # A key never changes partition. Grouping by the partition columns too lets filters on them be pushed down.
        self._group = list(dict.fromkeys([*spec.key, *self._levels]))
        window_spec = f"PARTITION BY {', '.join(self._group)} ORDER BY {', '.join(f'{name} DESC' for name in order)}"
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {warehouse.qualified(spec.name)} AS
            SELECT {", ".join(self.schema.names)}
            FROM (SELECT *, row_number() OVER ({window_spec}) AS age FROM {self.name}) WHERE age = 1
            """)

    def current(self, stored: DataFrame) -> DataFrame:
        tiebreak_cols = [
            name for name in stored.columns if name not in (*self._group, *self._order)
        ]
        return deduplicate_by_key(stored, self._group, self._order + tiebreak_cols)

    def upsert(self, rows: DataFrame) -> None:
        """Append ``rows`` as new versions of their keys."""
        self.recover()
        version = F.lit(increment_counter(self.spark, self._versions))
        write_metrics = Observation()
        self._insert(
            self._conform(rows).withColumn(VERSION, version),
            overwrite=False,
            written=write_metrics,
        )
        self._written.update(write_metrics.get["partitions"])

    def compact(self, max_files: int = MAX_FILES) -> list[str]:
        """Drop superseded versions from partitions with more than ``max_files`` files and return those partitions.

        Only partitions written since the last call are checked.
        """
        self.recover()
        file_counts = {
            name: count_glob_matches(self.spark, f"{self.path}/{name}/part-*")
            for name in self._written
        }
        partitions_to_compact, self._written = [
            name for name, count in file_counts.items() if count > max_files
        ], set()
        if partitions_to_compact:
            self._rewrite(self.current(self.stored(partitions_to_compact)))
        return partitions_to_compact
