"""In-memory and distributed connected components algorithms."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickweave.sources.files import drop_scratch_tables, stash


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along the edges from ``src`` to ``dst``, and return the updated roots.

    ``roots`` maps each node index to the smallest node in its component.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Each node points to its smallest lower-valued neighbour. These paths are compressed, and the algorithm recurses on
    the edges between the resulting roots. The number of remaining nodes at least halves every two rounds.
    """
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    directed = stash(
        pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    if directed.isEmpty():
        return directed
    roots = _compress_paths(directed.groupBy("node").agg(F.min("root").alias("root")))
    new_roots = connected_components(
        _replace_with_roots(_replace_with_roots(directed, "node", roots), "root", roots)
    )
    return _replace_with_roots(roots, "root", new_roots).unionByName(new_roots)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    parents = stash(parents)
    while True:
        progress = Observation()
        joined = parents.join(parents.toDF("root", "next"), "root", "left")
        observed = joined.observe(progress, F.count("next").alias("moved"))
        previous = parents
        parents = stash(
            observed.select("node", F.coalesce("next", "root").alias("root"))
        )
        drop_scratch_tables(previous)
        if not progress.get["moved"]:
            return parents


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. A plain join suffices, as AQE handles skew from hot roots."""
    joined = df.join(roots.toDF(column, "moved"), column, "left")
    return joined.withColumn(column, F.coalesce("moved", column)).select(*df.columns)
