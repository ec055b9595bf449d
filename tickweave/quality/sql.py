"""DuckDB SQL equivalents of the data quality checks."""

from tickweave.functions.sql import bucket_start, parse_json_document, utc_date
from tickweave.prices.sql import CANDLES_CTE, PRICED_CTE, SERIES_WINDOW
from tickweave.streaming.sql import (
    ALL_MESSAGES_CTES,
    CANDLE_MESSAGES_CTES,
    LATEST_MESSAGE_ORDER,
)

WAREHOUSE_QUALITY_REPORT = f"""
SELECT day, count(*) AS row_count, count(DISTINCT id) AS pairs, count(*) - count(DISTINCT (id, timestamp)) AS repeats,
       count(*) FILTER (close IS NULL OR NOT isfinite(close)) AS missing_closes,
       count(*) FILTER (isfinite(close) AND close <= 0) AS nonpositive_closes,
       count(*) FILTER (partition_date IS DISTINCT FROM day) AS misfiled,
       count(*) FILTER (ingestion_timestamp IS NULL) AS missing_ingestion,
       floor(max(epoch_us(ingestion_timestamp) - epoch_us(timestamp)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, {utc_date("timestamp")} AS day FROM historical_data) GROUP BY day
"""

CANDLE_GAP_REPORT = f"""
WITH covered AS (
    SELECT DISTINCT id, {bucket_start("timestamp", 3600)} AS hour_start FROM historical_data WHERE isfinite(close))
SELECT id, hour_start + to_hours(1) AS gap_start,
       lead(hour_start) OVER (PARTITION BY id ORDER BY hour_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS missing_hours
FROM covered QUALIFY missing_hours > 0
"""

CANDLE_REVISION_REPORT = """
SELECT id, timestamp, count(*) AS deliveries, count(DISTINCT close) AS versions,
       first(close ORDER BY ingestion_timestamp NULLS FIRST, close) AS first_close,
       last(close ORDER BY ingestion_timestamp NULLS FIRST, close) AS final_close,
       100 * (final_close - first_close) / nullif(first_close, 0) AS revision_pct
FROM historical_data WHERE isfinite(close) GROUP BY id, timestamp HAVING count(DISTINCT close) > 1
"""

PRICE_SPIKE_REPORT = f"""
WITH {PRICED_CTE},
neighbourhoods AS (
    SELECT *, list_sort(list(close) OVER ({SERIES_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS nearby FROM priced)
SELECT id, timestamp, close, nearby[(len(nearby) + 1) // 2] AS local_median, close / local_median AS ratio
FROM neighbourhoods WHERE len(nearby) >= 3 AND (ratio > 1.5 OR ratio < 0.6)
"""

SNAPSHOT_PRICE_VS_CANDLE = f"""
WITH {PRICED_CTE},
spots AS (
    SELECT id, ingestion_timestamp AS snapshot_time, max(price) AS price FROM market_data
    WHERE ingestion_timestamp IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL)
SELECT s.*, max(timestamp) AS candle_time, arg_max(close, timestamp) AS close,
       price / arg_max(close, timestamp) AS price_ratio
FROM spots s LEFT JOIN priced p ON s.id = p.id AND timestamp BETWEEN snapshot_time - to_hours(24) AND snapshot_time
GROUP BY s.id, snapshot_time, price
"""

FETCH_FAILURE_REPORT = f"""
WITH calls AS (
    SELECT run_time, 'stats' AS endpoint, product_id, http_status, {parse_json_document("body")} AS doc FROM stats_responses
    UNION ALL SELECT run_time, 'ticker', product_id, http_status, {parse_json_document("body")} FROM ticker_responses
    UNION ALL SELECT run_time, 'candles', product_id, http_status, {parse_json_document("body", "ARRAY")} FROM candle_responses)
SELECT run_time, endpoint, count(*) AS calls, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 429)) AS http_errors,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS bad_bodies,
       count(doc) FILTER (http_status = 200) AS succeeded,
       count(DISTINCT product_id) - count(DISTINCT product_id) FILTER (http_status = 200 AND doc IS NOT NULL)
           AS products_never_served
FROM calls GROUP BY run_time, endpoint
"""

QUARANTINE_BAD_MESSAGES = f"""
WITH {ALL_MESSAGES_CTES}
SELECT topic, msg_partition, msg_offset, reason, coalesce(id, 'unknown') AS message_key, msg_value,
       {utc_date("msg_time")} AS partition_date
FROM messages WHERE reason IS NOT NULL
"""

UNDECLARED_FIELDS_REPORT = f"""
WITH {ALL_MESSAGES_CTES}
SELECT topic, field, count(*) AS messages,
       count(*) FILTER (json_extract_string(doc, '$."' || field || '"') <> '') AS filled,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT topic, msg_time, doc, unnest(list_distinct(json_keys(doc))) AS field FROM messages)
WHERE field NOT IN ('id', 'ingestion_timestamp', 'partition_date')
  AND NOT (topic = 'historical' AND field IN ('timestamp', 'close'))
  AND NOT (topic = 'market'
           AND field IN ('base_currency', 'quote_currency', 'display_name', 'status', 'volume_30d', 'price', 'rank'))
GROUP BY topic, field
"""

RECONCILE_TOPIC_WITH_TABLE = f"""
WITH {CANDLES_CTE}, {CANDLE_MESSAGES_CTES},
latest AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY id, timestamp {LATEST_MESSAGE_ORDER}) = 1)
SELECT coalesce(c.id, m.id) AS id, count(*) FILTER (m.id IS NULL) AS only_in_table,
       count(*) FILTER (c.id IS NULL) AS only_in_topic,
       count(*) FILTER (c.id = m.id AND c.close IS NOT DISTINCT FROM m.close) AS equal_close,
       count(*) FILTER (c.id = m.id AND c.close IS DISTINCT FROM m.close) AS different_close
FROM candles c FULL JOIN latest m ON c.id = m.id AND c.timestamp = m.timestamp GROUP BY 1
"""

APPROX_HEAVY_KEYS = """
SELECT msg_partition, msg_key, count(*) AS messages,
       sum(count(*)) OVER (PARTITION BY msg_partition)::BIGINT AS partition_messages
FROM candle_messages GROUP BY msg_partition, msg_key
QUALIFY msg_key IS NOT NULL AND 100 * messages >= partition_messages
"""

PAIR_FRESHNESS_REPORT = f"""
SELECT id, last_candle, last_snapshot, (last_snapshot - {utc_date("last_candle")})::INT AS days_behind,
       CASE WHEN last_candle IS NULL THEN 'no_candles' WHEN last_snapshot IS NULL THEN 'no_snapshots'
            WHEN days_behind > 2 THEN 'stale' ELSE 'current' END AS state
FROM (SELECT id, max(timestamp) AS last_candle FROM historical_data WHERE isfinite(close) AND close > 0 GROUP BY id)
FULL JOIN (
    SELECT id, max(partition_date) AS last_snapshot FROM market_data WHERE partition_date IS NOT NULL GROUP BY id)
USING (id)
"""

ID_VARIANT_REPORT = """
SELECT id, row_count, first_value(id) OVER spellings AS usual_id, max(row_count) OVER spellings AS usual_row_count
FROM (SELECT id, count(*) AS row_count FROM historical_data GROUP BY id)
WINDOW spellings AS (PARTITION BY upper(trim(id, ' ')) ORDER BY row_count DESC, id)
QUALIFY id <> usual_id
"""
