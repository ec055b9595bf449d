import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import frame, get_physical_plan
from tests.support import collect_rows
from tickweave.llm.sharding import assign_shards

SIZED_ROWS_SCHEMA = "id long, bytes long"


def shard(spark, rows, num_shards, schema=SIZED_ROWS_SCHEMA):
    return assign_shards(frame(spark, rows, schema), "id", F.col("bytes"), num_shards)


def test_prefix_sum_continues_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 500)) for n in range(3000)]
    total_bytes = sum(size for _, size in rows)
    offset = 0
    row_counts = Counter()
    shard_sizes = Counter()
    expected = []
    for n, size in rows:
        shard_id = (2 * offset + size) * 7 // (2 * total_bytes)
        expected.append(
            (n, size, shard_id, row_counts[shard_id], shard_sizes[shard_id])
        )
        offset, row_counts[shard_id], shard_sizes[shard_id] = (
            offset + size,
            row_counts[shard_id] + 1,
            shard_sizes[shard_id] + size,
        )
    sharded_df = shard(spark, rng.sample(rows, len(rows)), 7)
    assert collect_rows(sharded_df) == expected
    assert all(abs(size - total_bytes / 7) <= 500 for size in shard_sizes.values())
    assert "Python" not in get_physical_plan(sharded_df)


def test_duplicate_rows_are_distributed_across_all_shards(spark, many_partitions):
    assignments = collect_rows(shard(spark, [(5, 10)] * 900, 3), "shard", "slot")
    assert assignments == [
        (shard_id, slot) for shard_id in range(3) for slot in range(300)
    ]


def test_null_keys_sort_first_and_invalid_sizes_count_as_zero(spark):
    assignments = collect_rows(
        shard(spark, [(2, None), (None, 10), (1, -4), (3, 10)], 2),
        "id",
        "shard",
        "slot",
        "byte_offset",
    )
    assert assignments == [(None, 0, 0, 0), (1, 1, 0, 0), (2, 1, 1, 0), (3, 1, 2, 0)]


def test_oversized_row_leaves_empty_shards_without_overflow(spark):
    assert collect_rows(
        shard(spark, [(1, 1), (2, 2**61), (3, 1)], 1001), "id", "shard"
    ) == [(1, 0), (2, 500), (3, 1000)]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, 0), (2, 0)], [(0, 0), (0, 1)])]
)
def test_handles_empty_input_and_zero_total_size(spark, rows, expected):
    assert collect_rows(shard(spark, rows, 4), "shard", "slot") == expected


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    schema = f"{SIZED_ROWS_SCHEMA}, Shard string, key string, range string, row string, size string"
    sharded_df = shard(spark, [(1, 4, "old", "k", "r", "w", "s")], 1, schema)
    assert sharded_df.columns == [
        "id",
        "bytes",
        "key",
        "range",
        "row",
        "size",
        "shard",
        "slot",
        "byte_offset",
    ]
    assert collect_rows(sharded_df) == [(1, 4, "k", "r", "w", "s", 0, 0, 0)]
