"""DataFrame and Arrow utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickweave.operators.joins import BROADCAST_ROWS, broadcast_if_small
from tickweave.operators.ranking import with_global_row_numbers
from tickweave.session import materialize
from tickweave.sources.files import stash

# Several copies of a batch are held off-heap and in the Python worker, and neither releases that memory promptly.
MAX_BATCH_BYTES = 2**21
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Results can be larger than their input texts, so output batches are smaller than input batches.
_OUTPUT_BATCH_ROWS = 256


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`MAX_BATCH_BYTES`, unless the session already configures a limit.

    A batch includes the row that reaches the limit. The setting is not restored, because Spark reads it only at
    execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a limit on the batch size in bytes."""
    limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each row, decoding one row at a time."""
    return make_row_udf_with_setup(
        lambda: None, lambda _, *values: func(*values), result_type
    )


def make_row_udf_with_setup(
    setup: Callable[[], object],
    func: Callable,
    result_type: str,
    unpack: Callable[[pa.Scalar], object] = lambda value: value.as_py(),
) -> Callable[..., Column]:
    """Like :func:`make_row_udf`, but call ``setup`` once per task and pass its result as ``func``'s first argument."""
    limit_arrow_batch_bytes(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        task_state = setup()
        for batch in batches:
            rows = zip(*batch, strict=True) if isinstance(batch, tuple) else zip(batch)
            while results := [
                func(task_state, *map(unpack, row))
                for row in islice(rows, _OUTPUT_BATCH_ROWS)
            ]:
                yield pa.array(results, arrow_type)

    return F.arrow_udf(apply, result_type)


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path to a PyArrow file system and path, for use within a task."""
    return FileSystem.from_uri(quote(location, safe="/:@"))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(df: DataFrame, key: Column, results: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to ``results``, matching the ``key`` expression to the ``key`` column of ``results``.

    The other columns of ``results`` replace any columns of the same name in ``df``.
    """
    join_key = unique_column_name(df, "_key")
    keyed = df.withColumn(join_key, key).drop(
        *(column for column in results.columns if column != "key")
    )
    return keyed.join(results.withColumnRenamed("key", join_key), join_key, how).drop(
        join_key
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, max_cells: int = BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys_df["key"]``, and possible matches.

    A Bloom filter of at most ``max_cells`` 64-bit cells is probed during the scan, so only possible matches need to be
    shuffled for an exact join. A saturated filter only adds false positives. Both inputs are read twice, so materialize
    them first.
    """
    num_cells = min(keys_df.count() // 4 + 1, max_cells)
    hash_col, cell_col, bits_col = (
        unique_column_name(df, name) for name in ("_digest", "_cell", "_filled")
    )
    bit_positions = (
        F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)
    key_hashes = keys_df.select(F.xxhash64("key").alias(hash_col))
    bloom = key_hashes.groupBy(F.pmod(hash_col, num_cells).alias(cell_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed = df.withColumn(hash_col, F.xxhash64(key))
    probed = probed.join(
        F.broadcast(bloom), F.pmod(hash_col, num_cells) == F.col(cell_col), "left"
    )
    hit = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.where(~hit).drop(hash_col, cell_col, bits_col), probed.where(
        hit
    ).drop(hash_col, cell_col, bits_col)


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by hash, prefiltering so that only slightly more are shuffled."""
    row_hash = F.xxhash64(*df.columns)
    distinct_count = df.agg(F.approx_count_distinct(row_hash, 0.02)).first()[0]
    return (
        df.where(_is_sample_candidate(row_hash, F.lit(distinct_count), size))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def sample_texts(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts per stratum from ``df``, which has ``stratum`` and ``text`` columns.

    Sampling is by text hash, so it is independent of row order and duplicate texts count once. The result adds the
    hash as ``draw`` and its 1-based rank within the stratum as ``place``. The top n ranks are also a uniform sample.
    """
    hashed = df.select("stratum", "text", F.xxhash64("text").alias("draw")).dropna()
    strata = materialize(
        hashed.groupBy("stratum").agg(
            F.approx_count_distinct("draw", 0.02).alias("texts")
        )
    )
    is_candidate = _is_sample_candidate(F.col("draw"), F.col("texts"), size)
    candidates = stash(
        hashed.join(broadcast_if_small(strata, strata.count()), "stratum")
        .where(is_candidate)
        .drop("texts")
        .distinct()
    )
    ranked = with_global_row_numbers(
        candidates.drop("text"), ["stratum", "draw"], {"place": ["stratum"]}
    )
    sampled_keys = materialize(ranked.where(F.col("place") <= size))
    return candidates.join(
        broadcast_if_small(sampled_keys, sampled_keys.count()), ["stratum", "draw"]
    )


def _is_sample_candidate(row_hash: Column, distinct_count: Column, size: int) -> Column:
    """Check whether a hash could be among the ``size`` smallest of about ``distinct_count``, with a safety margin."""
    return (row_hash / 2.0**64 + 0.5) * distinct_count <= 1.2 * size + 100
