"""Maximum spanning forest and connected components of a graph of trading pairs.

Edges have at least the columns ``id_a``, ``id_b`` and ``strength``. They are ranked by descending strength, then by
``id_a`` and ``id_b``; this is a total order, so the forest is unique. In each round of Boruvka's algorithm, every
tree selects its strongest edge to another tree, which at least halves the number of trees.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.sources.files import drop_scratch_tables, stash


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the forest's edges, with a ``tree`` column identifying each edge's connected component.

    Trees are merged by joins and aggregations until no edges between trees remain.
    """
    columns = edges.columns
    cross_edges = stash(
        edges.withColumns({"tree_a": F.col("id_a"), "tree_b": F.col("id_b")})
    )
    forest = edges.sparkSession.createDataFrame(
        [], edges.withColumn("tree", F.col("id_a")).schema
    )
    while not cross_edges.isEmpty():
        best_edges = stash(_strongest_edge_per_tree(cross_edges, columns))
        roots = _find_roots(best_edges)
        stale_tables = (cross_edges, forest, best_edges, roots)
        new_edges = _relabel_trees(
            best_edges.select(*columns, "tree"), "tree", roots
        ).distinct()
        forest = stash(new_edges.unionByName(_relabel_trees(forest, "tree", roots)))
        cross_edges = stash(_contract_edges(cross_edges, roots, columns))
        drop_scratch_tables(*stale_tables)
    return forest.select(*columns, "tree")


def local_spanning_forest(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute the spanning forest of edges that fit in one task's memory, labelling each edge with its ``tree``."""
    id_ranks, _ = pd.factorize(
        np.concatenate([edges["id_a"], edges["id_b"]]), sort=True
    )
    rank_a, rank_b = np.split(id_ranks, 2)
    edges = edges.iloc[np.lexsort((rank_b, rank_a, -edges["strength"].to_numpy()))]
    node_codes, node_ids = pd.factorize(np.concatenate([edges["id_a"], edges["id_b"]]))
    src, dst = np.split(node_codes, 2)
    in_forest, root = _span(src, dst, len(node_ids))
    return edges[in_forest].assign(tree=node_ids[root[src[in_forest]]])


def _span(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the forest's edges and each node's root, given edges as node indices, strongest first."""
    in_forest = np.zeros(len(src), dtype=bool)
    nodes = np.arange(num_nodes)
    root = nodes
    cross_edges = np.arange(len(src))
    while (
        cross_edges := cross_edges[root[src[cross_edges]] != root[dst[cross_edges]]]
    ).size:
        best_edges = np.full(num_nodes, len(src))
        np.minimum.at(best_edges, root[src[cross_edges]], cross_edges)
        np.minimum.at(best_edges, root[dst[cross_edges]], cross_edges)
        trees = np.flatnonzero(best_edges < len(src))
        new_edges = best_edges[trees]
        in_forest[new_edges] = True
        parent = nodes.copy()
        parent[trees] = root[src[new_edges]] + root[dst[new_edges]] - trees
        parent = np.where(parent[parent] == nodes, np.minimum(parent, nodes), parent)
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        root = parent[root]
    return in_forest, root


def _strongest_edge(columns: list[str]) -> Column:
    return F.min_by(
        F.struct(*columns), F.struct(-F.col("strength"), "id_a", "id_b")
    ).alias("best")


def _strongest_edge_per_tree(cross_edges: DataFrame, columns: list[str]) -> DataFrame:
    both_directions = F.stack(F.lit(2), "tree_a", "tree_b", "tree_b", "tree_a").alias(
        "tree", "parent"
    )
    return (
        cross_edges.select(*columns, both_directions)
        .groupBy("tree")
        .agg(_strongest_edge([*columns, "parent"]))
        .select("tree", "best.*")
    )


def _find_roots(best_edges: DataFrame) -> DataFrame:
    """Map each tree to its root by pointer jumping along the selected edges."""

    def with_grandparent(pointers: DataFrame) -> DataFrame:
        return pointers.join(pointers.toDF("root", "next"), "root")

    # Each chain ends in a cycle of two trees; the one with the smaller ID becomes the root.
    initial_root = F.when(
        F.col("next") == F.col("tree"), F.least("tree", "root")
    ).otherwise(F.col("root"))
    parents = best_edges.select("tree", F.col("parent").alias("root"))
    pointers = stash(
        with_grandparent(parents).select("tree", initial_root.alias("root"))
    )
    while (
        not with_grandparent(pointers).where(F.col("next") != F.col("root")).isEmpty()
    ):
        previous, pointers = pointers, stash(
            with_grandparent(pointers).select("tree", F.col("next").alias("root"))
        )
        drop_scratch_tables(previous)
    return pointers


def _relabel_trees(df: DataFrame, tree_col: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("tree", tree_col), tree_col, "left")
    return joined.withColumn(tree_col, F.coalesce("root", tree_col)).drop("root")


def _contract_edges(
    cross_edges: DataFrame, roots: DataFrame, columns: list[str]
) -> DataFrame:
    """Relabel edges after a merge, drop self-loops and keep the strongest edge between any two trees."""
    return (
        _relabel_trees(_relabel_trees(cross_edges, "tree_a", roots), "tree_b", roots)
        .where(F.col("tree_a") != F.col("tree_b"))
        .groupBy(
            F.least("tree_a", "tree_b").alias("tree_a"),
            F.greatest("tree_a", "tree_b").alias("tree_b"),
        )
        .agg(_strongest_edge(columns))
        .select("best.*", "tree_a", "tree_b")
    )
