"""Spark session setup, and caching and checkpointing helpers that tolerate executor loss."""

import secrets
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch of a live table needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Maximum tasks per input split. More are not worth the overhead, even with idle cores.
TASKS_PER_SPLIT = 64


def build_session(
    app_name: str = "tickweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and parallelism are left to ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    Use ``spark.checkpoint.dir`` or the existing checkpoint directory, falling back to one in the Spark warehouse.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    shared_dir = (
        configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    ensure_shared_folder(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references if the result is joined back to its source.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit, even on error."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a ``with`` block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached_in_place(rows: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Like :func:`cached`, but preserve the partitioning so that operations on the partition key avoid a shuffle.

    ``rows`` must already be partitioned by that key into ``tasks`` partitions.
    """
    # Spark reshuffles if an operation expects a different partition count, or after partitions are coalesced.
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # It would also reshuffle when the join keys are a superset of the partition keys.
    settings["spark.sql.requireAllClusterKeysForCoPartition"] = "false"
    with session_settings(rows.sparkSession, settings), cached(rows):
        # The cache only reports its output partitioning once it is materialized.
        rows.count()
        yield rows


def table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies the settings for table writes and file listing."""
    settings = {
        # AQE splits a skewed day across writers, but must not coalesce a small multi-day load into one task.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # List directories with one task per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
        # Randomize the attempt ID so that Hadoop's committer does not commit files left by a killed writer.
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }
    return session_settings(spark, settings)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use idle cores, and return their results in order.

    If a step fails, its exception is raised after all steps have finished.
    """
    # Apply the settings around all steps so that one step cannot revert them while another still needs them.
    with table_settings(spark), ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer splits than cores to parallelize expensive parsing. Larger scans are unchanged.

    The partition key is the first column, which is a sequence number in all landed tables and topics.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, splits * TASKS_PER_SPLIT), df.columns[0])
        if 0 < splits < cores
        else df
    )
