import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import frame, get_physical_plan
from tests.support import collect_rows
from tickweave.llm.components import connected_components, union_components
from tickweave.llm.frames import (
    MAX_BATCH_BYTES,
    limit_arrow_batch_bytes,
    map_batches,
    sample_rows,
    sample_texts,
    split_by_bloom_filter,
)
from tickweave.session import session_settings


def test_sample_texts_is_bounded_deduplicated_and_order_independent(spark):
    rows = (
        [("big", f"text {n}") for n in range(2000)]
        + [("copies", "same")] * 500
        + [("copies", None), (None, "x")]
    )
    schema = "stratum string, text string"
    sample = collect_rows(
        sample_texts(frame(spark, rows, schema), 50), "stratum", "place", "text"
    )
    assert [row[:2] for row in sample] == [
        *(("big", rank) for rank in range(1, 51)),
        ("copies", 1),
    ]
    assert (
        collect_rows(
            sample_texts(frame(spark, rows[::-1], schema), 50),
            "stratum",
            "place",
            "text",
        )
        == sample
    )


def test_sample_rows_selects_smallest_hashes(spark):
    df = spark.range(30_000).selectExpr("greatest(id, 10000) AS id")
    assert collect_rows(sample_rows(df, 500)) == collect_rows(
        df.distinct().orderBy(F.xxhash64("id")).limit(500)
    )


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (7777, 7777),
        (999, 100),
    ]
    roots = collect_rows(connected_components(frame(spark, edges, "a long, b long")))
    assert roots == [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 400), 999)
    ]


def test_incremental_union_preserves_earlier_merges():
    roots = union_components(np.arange(7), np.array([5, 3]), np.array([6, 4]))
    assert union_components(
        roots, np.array([6, 4, 2]), np.array([4, 1, 2])
    ).tolist() == [0, 1, 2, 1, 1, 1, 1]


def test_batch_ends_with_row_that_reaches_byte_limit(spark):
    texts_df = spark.range(0, 12, 1, 1).select(
        F.rpad(F.col("id").cast("string"), MAX_BATCH_BYTES * 2 // 5, "x")
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert collect_rows(sizes_df) == [(3,)] * 4


def test_preserves_configured_arrow_batch_limit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: "32m"}):
        limit_arrow_batch_bytes(spark)
        assert spark.conf.get(config_key) == "32m"


@pytest.mark.parametrize(("max_cells", "most_doubtful"), [(1000, 1200), (1, 10_000)])
def test_bloom_split_preserves_rows_without_false_negatives_even_when_saturated(
    spark, max_cells, most_doubtful
):
    df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS id", "'kept' AS _digest", "7 AS _CELL", "8 AS key"
    )
    keys_df = spark.range(0, 10_000, 10).selectExpr("nullif(id, 0) AS key")
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, F.col("id"), keys_df, max_cells
    )
    assert collect_rows(unmatched_df.union(candidates_df)) == collect_rows(df)
    assert unmatched_df.filter("id IS NULL OR id % 10 = 0").isEmpty()
    assert candidates_df.count() <= most_doubtful


def test_bloom_split_shuffles_only_the_filter(spark, many_partitions):
    unmatched_df, _ = split_by_bloom_filter(
        spark.range(100), F.col("id"), spark.range(10).toDF("key")
    )
    assert (
        get_physical_plan(unmatched_df).count("Exchange hashpartitioning")
        == get_physical_plan(unmatched_df).count("partial_bit_or")
        == 1
    )
