"""Hadoop FileSystem helpers that work with any URI scheme."""

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickweave.session import ensure_shared_folder

_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, glob_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(glob_path) or ())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Persist a boolean flag as a file: one byte for true, empty for false."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.writeBytes("1" if value else "")
    finally:
        stream.close()


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Read a flag written by :func:`set_flag`. Return false if the file does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def read_counter(spark: SparkSession, counter_dir: str, initial_value: int) -> int:
    """Read the counter stored as the name of a directory's only entry, creating it at ``initial_value`` if missing."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{counter_dir}/[0-9]*")
    values = [
        int(entry.getPath().getName()) for entry in fs.globStatus(glob_path) or ()
    ]
    if not values:
        make_folder(spark, f"{counter_dir}/{initial_value}")
    return max(values, default=initial_value)


def increment_counter(spark: SparkSession, counter_dir: str) -> int:
    """Increment a directory's counter (see :func:`read_counter`) and return the new value."""
    current = read_counter(spark, counter_dir, 0)
    (fs, old_path), (_, new_path) = (
        _get_filesystem_and_path(spark, f"{counter_dir}/{value}")
        for value in (current, current + 1)
    )
    if not fs.rename(old_path, new_path):
        raise OSError(f"The number in {counter_dir} could not be counted up")
    return current + 1


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/tickweave-{uuid.uuid4().hex}"


def stash(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table gives Spark accurate size statistics. Iterative self-joins need these, because
    size estimates would otherwise multiply with each iteration.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    scratch_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _SCRATCH_PATHS[scratch_df] = path
    return scratch_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by :func:`stash`. Other DataFrames are ignored."""
    for df in dfs:
        if path := _SCRATCH_PATHS.pop(df, None):
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)
