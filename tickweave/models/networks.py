"""Correlation graph in which edges connect trading pairs with strongly correlated daily returns.

When many pairs are correlated the graph is nearly complete, so the full edge list is never shuffled. An edge outside
the spanning forest of two tiles cannot be in the global spanning forest, so each task emits only its local forest
and, where needed, the degree of each vertex.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.statistics import TIE_DECIMALS
from tickweave.models.similarity import COMOVEMENT_THRESHOLD, correlate
from tickweave.operators.graphs import local_spanning_forest, spanning_forest
from tickweave.operators.joins import salted_join
from tickweave.operators.tiles import TILE_SIZE, Tile, compare_tiles, select_pairs
from tickweave.prices.daily import MIN_DAYS, daily_returns, pack_returns
from tickweave.session import materialize
from tickweave.sources.inputs import read_history


def _build_edges(left: Tile, right: Tile, threshold: float) -> pd.DataFrame:
    _, pearson = correlate(left, right)
    strength = pearson.round(TIE_DECIMALS)
    return select_pairs(
        left, right, strength >= threshold, strength=strength, correlation=pearson
    )


def correlation_spanning_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the maximum spanning forest of the edges with a correlation of at least ``threshold``."""
    series_df = pack_returns(daily_returns(read_history(spark, data_dir)), MIN_DAYS)
    candidate_edges_df = compare_tiles(
        series_df,
        lambda left, right: local_spanning_forest(
            _build_edges(left, right, threshold)
        ).drop(columns="tree"),
        "id_a string, id_b string, strength double, correlation double",
        tile_size,
    )
    return spanning_forest(candidate_edges_df).select("id_a", "id_b", "correlation")


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = COMOVEMENT_THRESHOLD,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the connected components of the correlation graph, labelling each with its smallest id."""

    def find_local_components(left: Tile, right: Tile) -> pd.DataFrame:
        """Return the component representative and degree of each connected vertex within these two tiles."""
        edges = _build_edges(left, right, threshold)
        members = (
            local_spanning_forest(edges)
            .melt("tree", ["id_a", "id_b"], value_name="id")
            .drop_duplicates("id")
        )
        degrees = pd.concat([edges["id_a"], edges["id_b"]]).value_counts()
        return members.assign(links=members["id"].map(degrees))[["id", "tree", "links"]]

    series_df = materialize(
        pack_returns(daily_returns(read_history(spark, data_dir)), 1)
    )
    eligible_df = series_df.where(F.size("returns") >= MIN_DAYS)
    local_components_df = materialize(
        compare_tiles(
            eligible_df,
            find_local_components,
            "id string, tree string, links bigint",
            tile_size,
        )
    )
    edges_df = (
        local_components_df.where(F.col("id") != F.col("tree"))
        .select("id", "tree", F.lit(1.0))
        .toDF("id_a", "id_b", "strength")
    )
    forest_df = spanning_forest(edges_df.distinct())
    members_df = materialize(
        forest_df.select(
            F.explode(F.array("id_a", "id_b")).alias("id"), "tree"
        ).distinct()
    )
    components_df = members_df.groupBy("tree").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        series_df.select("id")
        .join(
            salted_join(members_df, components_df, ["tree"], spread_by="id"),
            "id",
            "left",
        )
        .join(
            local_components_df.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .select(
            "id", F.coalesce("group_id", "id").alias("group_id"), "group_size", "links"
        )
        .fillna({"group_size": 1, "links": 0})
    )
