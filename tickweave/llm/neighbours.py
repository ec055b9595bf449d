"""Approximate nearest neighbour search by inner product: a forest generates candidates, and exact scores rerank them.

The trees are fitted on a bounded sample and broadcast, and every vector is indexed by its leaf in each tree. A query
probes leaves from the forest's priority queue and is scored against their vectors in blocks of bounded size. The number
of leaves to probe is calibrated on a sample of the queries to reach the target recall against brute-force search.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.forest import Forest
from tickweave.llm.frames import make_row_udf_with_setup, sample_rows
from tickweave.sources.files import stash

NUM_TREES = 8
TARGET_RECALL = 0.96

# Sample size limits: total vector components for fitting the trees, and queries for calibrating the search.
SAMPLE_COMPONENTS = 2**22
CALIBRATION_QUERIES = 200

# Approximate number of queries, and of candidate vectors, that a task scores at a time.
BLOCK_ROWS = 1024

_PARTIAL_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A forest and a materialised table of every ``vec_id`` with its ``vector`` and ``leaves``."""

    forest: Forest
    members: DataFrame

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.forest.directions.shape[2] - 1


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = TARGET_RECALL,
    trees: int = NUM_TREES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` ``vec_id`` values per ``query_id``, with 1-based ``rank`` and exact ``score``.

    Scores are double-precision inner products, and ties go to the smaller id. A query never matches its own id, and
    matches all other candidates if there are fewer than ``k``. Ids are integers; duplicate ids keep their best score.
    Rows are ignored if the id is null or the vector is null, zero, has a null or non-finite component, or does not have
    the candidates' most common length. The result is empty if there are no valid rows. Other columns are not read.
    """
    index = build_index(
        select_valid_vectors(candidates, id_column, vector_column), trees
    )
    if index is None:
        return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    valid_queries = select_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == index.dimensions
    )
    return search_index(
        index,
        valid_queries,
        k,
        calibrate_leaf_count(index, valid_queries, k, recall),
        block_rows,
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a finite, non-zero vector."""
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame,
    trees: int = NUM_TREES,
    sample_components: int = SAMPLE_COMPONENTS,
) -> VectorIndex | None:
    """Index the vectors from :func:`select_valid_vectors` with the most common length. Return None for empty input."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    length_stats = vectors.groupBy(F.size("vector").alias("dimensions")).agg(
        F.count("*").alias("rows"), F.max(squared_norm)
    )
    most_common = length_stats.orderBy(F.desc("rows"), "dimensions").first()
    if most_common is None:
        return None
    dimensions, num_rows, max_squared_norm = most_common
    vectors = vectors.filter(F.size("vector") == dimensions)
    _, sample = _unpack_vectors(
        sample_rows(vectors, max(sample_components // dimensions, 1)).toArrow()
    )
    # A leaf size of about 2 * sqrt(num_rows) balances priority queue cost against scoring cost.
    num_leaves = min(math.sqrt(num_rows) / 2, len(sample) / 8)
    forest = Forest.fit(
        sample,
        math.sqrt(max_squared_norm),
        trees,
        max(math.ceil(math.log2(num_leaves)), 1),
    )
    forest_bc = vectors.sparkSession.sparkContext.broadcast(vars(forest))

    @F.arrow_udf("array<long>")
    def assign_leaves(batch: pa.Array) -> pa.Array:
        leaf_ids = Forest(**forest_bc.value).leaves(_to_matrix(batch))
        return pa.ListArray.from_arrays(
            np.arange(0, leaf_ids.size + 1, trees), leaf_ids.ravel()
        )

    return VectorIndex(
        forest, stash(vectors.withColumn("leaves", assign_leaves("vector")))
    )


def calibrate_leaf_count(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Return how many leaves to probe per query to reach ``recall`` on :data:`CALIBRATION_QUERIES` sampled queries."""
    sample = sample_rows(queries, CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return 0
    ids, vectors = _unpack_vectors(sample)

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _search_block(ids, vectors, *_unpack_vectors(batch), k)

    ground_truth = _merge_top_k(
        index.members.mapInArrow(brute_force_search, _PARTIAL_TOP_K_SCHEMA), k
    )
    # Safe to broadcast and collect: there are at most k neighbours per sampled query.
    neighbour_leaves = (
        index.members.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    missing = {query_id: [] for query_id in ids.tolist()}
    for query_id, _, leaves in neighbour_leaves.collect():
        missing[query_id].append(leaves)
    max_misses = (1 - recall) * sum(map(len, missing.values()))
    searches = dict(zip(ids.tolist(), map(index.forest.search, vectors), strict=True))
    num_probes = 0
    while sum(map(len, missing.values())) > max_misses:
        num_probes += 1
        for query_id, search in searches.items():
            leaf = next(search)
            missing[query_id] = [
                leaves for leaves in missing[query_id] if leaf not in leaves
            ]
    return num_probes


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    leaves: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rank the vectors in each query's first ``leaves`` leaves, probing more if needed to exceed ``k`` candidates."""
    spark = queries.sparkSession
    # Duplicate vectors tie on score, so only the k + 1 with the smallest ids can appear in any result.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = stash(
        index.members.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .distinct()
    )
    leaf_members = candidates.select(
        "vec_id", "vector", F.explode("leaves").alias("leaf")
    )
    leaf_sizes = _count_rows_per_leaf(leaf_members, index.forest)
    index_bc = spark.sparkContext.broadcast((vars(index.forest), leaf_sizes))

    def select_leaves(forest: Forest, vector: list[float]) -> list[int]:
        selected, candidates_per_tree = [], Counter()
        for leaf in forest.search(np.array(vector, np.float64)):
            selected.append(leaf)
            candidates_per_tree[leaf // forest.leaves_per_tree] += index_bc.value[
                1
            ].item(leaf)
            if len(selected) >= leaves and max(candidates_per_tree.values()) > k:
                break
        return selected

    leaf_ids = make_row_udf_with_setup(
        lambda: Forest(**index_bc.value[0]), select_leaves, "array<long>"
    )("vector")
    probes = stash(queries.withColumn("leaves", leaf_ids)).select(
        "vec_id", "vector", F.explode("leaves").alias("leaf")
    )
    probe_counts = _count_rows_per_leaf(probes, index.forest)
    active_leaves = np.flatnonzero((leaf_sizes > 0) & (probe_counts > 0))
    block_counts = {
        "leaf": active_leaves,
        "across": -(-leaf_sizes[active_leaves] // block_rows),
        "down": -(-probe_counts[active_leaves] // block_rows),
    }
    # Safe to broadcast: the sample size bounds the number of leaves.
    block_counts_df = F.broadcast(spark.createDataFrame(pa.table(block_counts)))

    def group_by_block(df: DataFrame, salt_column: str, replica_column: str):
        block_ids = {
            salt_column: F.pmod(F.xxhash64("vec_id"), salt_column),
            replica_column: F.sequence(F.lit(0), F.col(replica_column) - 1),
        }
        replicated = (
            df.join(block_counts_df, "leaf")
            .withColumns(block_ids)
            .withColumn(replica_column, F.explode(replica_column))
        )
        return replicated.groupBy("leaf", "down", "across")

    def rerank(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.table(
            _search_block(
                *_unpack_vectors(query_block), *_unpack_vectors(candidate_block), k
            )
        )

    cogrouped = group_by_block(probes, "down", "across").cogroup(
        group_by_block(leaf_members, "across", "down")
    )
    return _merge_top_k(cogrouped.applyInArrow(rerank, _PARTIAL_TOP_K_SCHEMA), k)


def _count_rows_per_leaf(df: DataFrame, forest: Forest) -> np.ndarray:
    counts_table = df.groupBy("leaf").count().toArrow()
    counts = np.zeros(forest.cuts.size, np.int64)
    counts[counts_table["leaf"].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def _merge_top_k(partials: DataFrame, k: int) -> DataFrame:
    """Merge each query's per-block top-k lists. They are streamed, so memory use does not grow with their number."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = (
                batch["query_id"]
                .take(pc.list_parent_indices(batch["vec_ids"]))
                .to_numpy()
            )
            yield _select_top_k(
                query_ids,
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
                k,
            )

    merged = (
        partials.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, _PARTIAL_TOP_K_SCHEMA)
    )
    return (
        merged.select("query_id", F.inline(F.arrays_zip("vec_ids", "scores")))
        .repartition("query_id")
        .groupBy("query_id", F.col("vec_ids").alias("vec_id"))
        .agg(F.max("scores").alias("score"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            ),
        )
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches within a block of vectors."""
    if not len(queries) or not len(vectors):
        return _select_top_k(ids[:0], ids[:0], np.zeros(0), k)
    approx_scores = queries @ vectors.T
    is_self = query_ids[:, None] == ids
    approx_scores[is_self] = -np.inf
    kth = max(len(np.unique(ids)) - k, 0)
    tolerance = (
        1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
        & ~is_self
    )
    # Rounding in a matrix product depends on position. Sum in a fixed order so a pair scores the same in every block.
    scores = np.zeros(len(rows))
    for query_components, vector_components in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_components[rows] * vector_components[columns]
    return _select_top_k(query_ids[rows], ids[columns], scores, k)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Aggregate scored pairs into one row per query with its top ``k`` ids and scores."""
    pairs = pa.table({"query": query_ids, "id": ids, "score": scores}).group_by(
        ["query", "id"], use_threads=False
    )
    query_ids, ids, scores = (
        column.to_numpy() for column in pairs.aggregate([("score", "max")])
    )
    order = np.lexsort((ids, -scores, query_ids))
    unique_query_ids, group_starts, group_sizes = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    top_k_indices = order[
        np.arange(len(order)) - np.repeat(group_starts, group_sizes) < k
    ]
    offsets = np.append(0, np.minimum(group_sizes, k).cumsum())
    lists = [
        pa.ListArray.from_arrays(offsets, values[top_k_indices])
        for values in (ids, scores)
    ]
    return pa.record_batch(
        [unique_query_ids, *lists], ["query_id", "vec_ids", "scores"]
    )


def _unpack_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), _to_matrix(rows["vector"])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return components.reshape(len(vectors), len(components) // max(len(vectors), 1))
