"""DuckDB SQL versions of the correlation searches, using a plain self-join of all pairs on ``day``."""

from tickweave.functions.sql import correlation
from tickweave.prices.sql import DAILY_CTES, SNAPSHOTS_CTES


def correlations(returns_table: str = "returns", min_days: int = 30) -> str:
    """Build the ``correlations`` CTE of pairwise correlations, including both orderings and self-correlations."""
    return f"""
correlations AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS common_days,
           CASE WHEN count(*) >= {min_days} THEN {correlation("a.daily_return", "b.daily_return")} END AS correlation
    FROM {returns_table} a JOIN {returns_table} b USING (day) GROUP BY a.id, b.id)"""


COMOVING_PAIRS = f"WITH {DAILY_CTES}, {correlations()} SELECT * FROM correlations WHERE id_a < id_b AND correlation >= 0.8"

TOP_PAIRS_CORRELATION_MATRIX = f"""
WITH {DAILY_CTES}, {SNAPSHOTS_CTES}, {correlations()},
leaders AS (SELECT id FROM placed WHERE is_latest AND position <= 20)
SELECT id_a, id_b, coalesce(common_days, 0) AS common_days, correlation
FROM (SELECT a.id AS id_a, b.id AS id_b FROM leaders a, leaders b) LEFT JOIN correlations USING (id_a, id_b)
"""

HEDGE_CANDIDATES = f"""
WITH {DAILY_CTES}, down_days AS (SELECT * FROM matched WHERE btc_return < 0), {correlations("down_days", 20)}
SELECT id_a AS id, row_number() OVER (PARTITION BY id_a ORDER BY round(correlation, 9), id_b)::INT AS place,
       id_b AS hedge_id, common_days, correlation
FROM correlations WHERE id_a <> id_b AND correlation IS NOT NULL QUALIFY place <= 3
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {DAILY_CTES}, {correlations()},
links AS MATERIALIZED (SELECT id_a, id_b FROM correlations WHERE id_a <> id_b AND round(correlation, 9) >= 0.8),
reachable AS (
    SELECT DISTINCT id, id AS other FROM returns
    UNION SELECT id, id_b FROM reachable JOIN links ON other = id_a)
SELECT id, min(other) AS group_id, count(*) AS group_size, (SELECT count(*) FROM links WHERE id_a = id) AS links
FROM reachable GROUP BY id
"""
