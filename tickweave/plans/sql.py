"""DuckDB SQL queries for the request plans."""

from tickweave.functions.sql import bucket_start
from tickweave.producer.sql import ranked_products_ctes

_CHUNKS_CTE = """
chunks AS (
    SELECT chunk::INT AS chunk, to_hours(24 * (365 - 7 * chunk)) AS starts_before,
           to_hours(24 * greatest(358 - 7 * chunk, 0)) AS ends_before
    FROM range(53) AS numbers(chunk))"""

BACKFILL_REQUEST_PLAN = f"""
WITH {ranked_products_ctes()}, {_CHUNKS_CTE}
SELECT run_time, id AS product_id, chunk, run_time - starts_before AS start_time, run_time - ends_before AS end_time,
       3600 AS granularity
FROM ranked, chunks WHERE rank <= 20
"""

BACKFILL_REPAIR_PLAN = f"""
WITH {_CHUNKS_CTE},
year AS (SELECT {bucket_start("max(timestamp)", 3600)} + to_hours(1) AS year_end FROM historical_data),
wanted AS (
    SELECT id, chunk, year_end - starts_before AS start_time, year_end - ends_before AS end_time
    FROM (SELECT id, min(timestamp) AS first_seen FROM historical_data GROUP BY id), chunks, year
    WHERE end_time > first_seen)
SELECT w.id, chunk, start_time, end_time, (CASE chunk WHEN 52 THEN 24 ELSE 168 END)::BIGINT AS expected_hours,
       count(DISTINCT {bucket_start("h.timestamp", 3600)}) AS covered_hours
FROM wanted w LEFT JOIN (SELECT * FROM historical_data WHERE isfinite(close)) h
    ON h.id = w.id AND h.timestamp >= start_time AND h.timestamp < end_time
GROUP BY w.id, chunk, start_time, end_time HAVING covered_hours < expected_hours
"""
