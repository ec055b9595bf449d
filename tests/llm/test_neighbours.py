import math

import numpy as np
import pytest

from tests.llm.support import frame
from tests.support import collect_rows
from tickweave.llm.forest import Forest
from tickweave.llm.neighbours import (
    build_index,
    calibrate_leaf_count,
    find_nearest_neighbours,
    search_index,
    select_valid_vectors,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors):
    return frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)


def brute_force_knn(vectors, query_ids, k):
    vectors_f64 = vectors.astype(np.float32).astype(np.float64)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors_f64 * vectors_f64[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_search_visits_each_leaf_once_starting_with_query_leaves():
    vectors = np.random.default_rng(1).normal(size=(512, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.fit(vectors, 1.0, trees=3, depth=4)
    visit_order = list(forest.search(vectors[0]))
    assert sorted(visit_order) == list(range(48))
    assert visit_order[:3] == forest.leaves(vectors)[0].tolist()
    assert set(np.bincount(forest.leaves(vectors).ravel())) == {32}


def test_recall_holds_for_varied_norms_beyond_calibration_queries(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    df = table(spark, vectors)
    actual = collect_rows(find_nearest_neighbours(df.filter("vec_id % 4 = 0"), df, 10))
    assert len(actual) == 7500
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(0, 3000, 4), 10)) >= 0.9
    )


def test_clustered_vectors_need_few_leaves(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    df = select_valid_vectors(
        table(spark, vectors / np.linalg.norm(vectors, axis=1)[:, None]),
        "vec_id",
        "embedding",
    )
    index = build_index(df, sample_components=32 * 1000)
    assert index.members.count() == 4000
    assert calibrate_leaf_count(index, df, 10, 0.95) < index.forest.leaves_per_tree / 4


def test_exhaustive_search_is_exact_with_skewed_data_and_small_blocks(spark):
    vectors = np.random.default_rng(4).normal(size=(150, 5))
    vectors[::3] = 2 * vectors[0]
    df = select_valid_vectors(table(spark, vectors), "vec_id", "embedding")
    result_df = search_index(
        build_index(df, trees=2),
        df.filter("vec_id % 5 = 0"),
        6,
        leaves=999,
        block_rows=12,
    )
    assert collect_rows(result_df) == brute_force_knn(vectors, range(0, 150, 5), 6)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (3, [2, -5]),
        (3, [1, 1]),
        (4, [-1, 0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (10, [-math.inf, 1]),
    ]
    df = frame(
        spark,
        [*valid_rows, *invalid_rows, (11, [1, 1, 1]), (None, [9, 9])],
        f"{VECTORS_SCHEMA}, vector int, leaf int",
    )
    result_df = find_nearest_neighbours(df.filter("vec_id = 1 OR vec_id > 4"), df, 20)
    assert collect_rows(result_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([], [(1, [1])]), ([(1, [1])], [(1, [1])])]
)
def test_no_neighbours_returns_empty_result_with_schema(spark, queries, candidates):
    result_df = find_nearest_neighbours(
        frame(spark, queries, VECTORS_SCHEMA),
        frame(spark, candidates, VECTORS_SCHEMA),
        3,
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert collect_rows(result_df) == []
