"""Brute-force reference implementations of the library's distributed computations."""

import pandas as pd

from tests.support import run_sql
from tickweave.prices.sql import DAILY_CTES, PRICED_CTE


def load_valid_closes(input_dir: str) -> pd.DataFrame:
    """Load the valid candles, ordered by id and timestamp."""
    return run_sql(
        input_dir, f"WITH {PRICED_CTE} SELECT * FROM priced ORDER BY id, timestamp"
    ).to_pandas()


def build_return_matrix(input_dir: str) -> pd.DataFrame:
    """Pivot daily returns to one row per day and one column per pair."""
    returns = run_sql(input_dir, f"WITH {DAILY_CTES} SELECT * FROM returns").to_pandas()
    return returns.pivot(index="day", columns="id", values="daily_return").sort_index()


def kruskal(edges: pd.DataFrame) -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Return the sorted edges of the maximum spanning forest and each node's component label."""
    components = {node: node for node in (*edges["id_a"], *edges["id_b"])}
    forest_edges = []
    for _, id_a, id_b in sorted(
        zip(-edges["strength"], edges["id_a"], edges["id_b"], strict=True)
    ):
        if components[id_a] != components[id_b]:
            forest_edges.append((id_a, id_b))
            components = {
                node: components[id_a] if label == components[id_b] else label
                for node, label in components.items()
            }
    return sorted(forest_edges), components
