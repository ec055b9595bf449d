"""DuckDB reference queries for each streaming job's output after all messages are processed."""

from tickweave.functions.sql import (
    is_path_missing,
    beta,
    parse_json_document,
    finite_or_null,
    extract_timestamp,
    extract_integer,
    number,
    string,
    utc_date,
)
from tickweave.metrics.sql import VOLATILITY


def _parsed_messages_subquery(table: str) -> str:
    return f"""(
        SELECT *, {string(".id")} AS id, {extract_timestamp(".ingestion_timestamp")} AS ingestion_timestamp
        FROM (SELECT *, {parse_json_document("try(decode(msg_value))")} AS doc FROM {table}))"""


_DERIVE_CURRENCY_FROM_ID = f"{is_path_missing('.base_currency')} AND contains(id, '-')"

MARKET_MESSAGES_CTES = f"""
market_feed AS (
    SELECT 'market' AS topic, *,
           CASE WHEN doc IS NULL THEN 'undecodable' WHEN id IS NULL THEN 'missing_id' END AS reason
    FROM {_parsed_messages_subquery("market_messages")}),
sent_products AS (
    SELECT *,
           CASE WHEN {_DERIVE_CURRENCY_FROM_ID} THEN split_part(id, '-', 1) ELSE {string(".base_currency")} END AS base_currency,
           CASE WHEN {_DERIVE_CURRENCY_FROM_ID} THEN id[strpos(id, '-') + 1:]
                ELSE {string(".quote_currency")} END AS quote_currency,
           {string(".display_name")} AS display_name, {string(".status")} AS status,
           {number(".volume_30d")} AS volume_30d, {number(".price")} AS price, {extract_integer(".rank")} AS rank,
           {utc_date("coalesce(ingestion_timestamp, msg_time)")} AS partition_date
    FROM market_feed WHERE reason IS NULL)"""

CANDLE_MESSAGES_CTES = f"""
candle_feed AS (
    SELECT 'historical' AS topic, *,
           CASE WHEN doc IS NULL THEN 'undecodable' WHEN id IS NULL THEN 'missing_id'
                WHEN coalesce(json_extract_string(doc, '$.timestamp'), '') = '' THEN 'missing_timestamp'
                WHEN coalesce({extract_integer(".timestamp")}, -1) NOT BETWEEN 0 AND 9999999999 THEN 'bad_timestamp'
           END AS reason
    FROM {_parsed_messages_subquery("candle_messages")}),
sent AS (
    SELECT *, try(to_timestamp({extract_integer(".timestamp")})) AS timestamp, {number(".close")} AS close
    FROM candle_feed WHERE reason IS NULL)"""

ALL_MESSAGES_CTES = f"""{MARKET_MESSAGES_CTES}, {CANDLE_MESSAGES_CTES},
messages AS (SELECT * FROM market_feed UNION ALL SELECT * FROM candle_feed)"""

LATEST_MESSAGE_ORDER = "ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC"

_LATEST_CANDLES_CTES = f"""{CANDLE_MESSAGES_CTES},
winners AS (
    SELECT id, timestamp, close FROM sent WHERE close > 0
    QUALIFY row_number() OVER (PARTITION BY id, timestamp {LATEST_MESSAGE_ORDER}) = 1),
hourly AS (
    SELECT w.*, p.close AS prev_close, w.close / p.close AS ratio
    FROM winners w JOIN winners p ON w.id = p.id AND w.timestamp = p.timestamp + to_hours(1))"""

_UPSERT_ACTION = "CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER versions THEN 'updated' ELSE 'inserted' END"

CONSUME_MARKET_TOPIC = f"""
WITH {MARKET_MESSAGES_CTES}
SELECT id, base_currency, quote_currency, display_name, status, volume_30d, price, rank, ingestion_timestamp,
       partition_date
FROM sent_products
"""

CONSUME_CANDLE_TOPIC = f"""
WITH {CANDLE_MESSAGES_CTES}
SELECT id, timestamp, close, ingestion_timestamp,
       {utc_date("CASE WHEN epoch(timestamp) = 0 THEN msg_time ELSE timestamp END")} AS partition_date
FROM sent
"""

CONSUME_ALL_TOPICS = f"""
WITH {ALL_MESSAGES_CTES}
SELECT topic, msg_partition, count(*) FILTER (reason IS NULL) AS loaded, count(reason) AS rejected,
       count(DISTINCT id) FILTER (reason IS NULL) AS pairs, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM messages GROUP BY ALL
"""

UPSERT_CANDLES = f"""
WITH {CANDLE_MESSAGES_CTES}
SELECT id, timestamp, close, ingestion_timestamp, {utc_date("timestamp")} AS partition_date, {_UPSERT_ACTION} AS action
FROM (
    SELECT id, timestamp, {finite_or_null("close")} AS close, ingestion_timestamp, true AS is_stored FROM historical_data
    UNION ALL SELECT id, timestamp, close, ingestion_timestamp, false FROM sent)
WINDOW versions AS (PARTITION BY id, timestamp)
QUALIFY row_number() OVER (
    versions ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST, is_stored DESC) = 1
"""

UPSERT_MARKET_SNAPSHOTS = f"""
WITH {MARKET_MESSAGES_CTES}
SELECT id, partition_date, volume_30d, price, ingestion_timestamp, {_UPSERT_ACTION} AS action
FROM (
    SELECT id, partition_date, {finite_or_null("volume_30d")} AS volume_30d, {finite_or_null("price")} AS price, ingestion_timestamp,
           true AS is_stored
    FROM market_data WHERE partition_date IS NOT NULL
    UNION ALL SELECT id, partition_date, volume_30d, price, ingestion_timestamp, false FROM sent_products)
WINDOW versions AS (PARTITION BY id, partition_date)
QUALIFY row_number() OVER (
    versions
    ORDER BY ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, volume_30d DESC NULLS LAST, is_stored DESC) = 1
"""

STREAM_DEDUP_CANDLES = (
    f"WITH {CANDLE_MESSAGES_CTES} SELECT DISTINCT id, timestamp, close FROM sent"
)

STREAM_CURRENT_PRODUCTS = f"""
WITH {MARKET_MESSAGES_CTES}
SELECT id, first(status {LATEST_MESSAGE_ORDER}) AS status, first(price {LATEST_MESSAGE_ORDER}) AS price,
       first(volume_30d {LATEST_MESSAGE_ORDER}) AS volume_30d, max(msg_time) AS updated_at,
       first(price {LATEST_MESSAGE_ORDER}) FILTER (price IS NOT NULL) AS last_known_price, count(*) AS messages
FROM sent_products GROUP BY id
"""

STREAM_TRADING_ACTIVITY = f"""
WITH {MARKET_MESSAGES_CTES},
latest AS (
    SELECT {utc_date("msg_time")} AS day, id, coalesce(volume_30d * price, 0) AS notional
    FROM sent_products WHERE quote_currency = 'USD' QUALIFY row_number() OVER (PARTITION BY id, day {LATEST_MESSAGE_ORDER}) = 1),
chart AS (
    SELECT day, id, row_number() OVER (PARTITION BY day ORDER BY notional DESC, id)::INT AS position, notional
    FROM latest QUALIFY position <= 20)
SELECT *, notional / nullif(sum(notional) OVER (PARTITION BY day), 0) AS share FROM chart
"""

STREAM_DAILY_BARS = f"""
WITH {_LATEST_CANDLES_CTES}
SELECT id, {utc_date("timestamp")} AS day, arg_min(close, timestamp) AS first_close,
       arg_max(close, timestamp) AS last_close, min(close) AS low_close, max(close) AS high_close,
       avg(close) AS mean_close, count(*) AS candles
FROM winners GROUP BY ALL
"""

STREAM_PRICE_INDEX = f"""
WITH {_LATEST_CANDLES_CTES}
SELECT id, min(timestamp) AS base_timestamp, arg_min(close, timestamp) AS base_close, max(timestamp) AS last_timestamp,
       arg_max(close, timestamp) AS last_close, 100 * last_close / base_close AS price_index
FROM winners GROUP BY id
"""

STREAM_VOLATILITY = f"WITH {_LATEST_CANDLES_CTES} SELECT id, timestamp, close, {VOLATILITY} FROM winners"

STREAM_BETA = f"""
WITH {_LATEST_CANDLES_CTES}
SELECT h.id, {utc_date("h.timestamp")} AS day, count(*) AS matches, {beta("(h.ratio - 1)", "(b.ratio - 1)")} AS beta
FROM hourly h JOIN hourly b ON h.timestamp = b.timestamp AND b.id = 'BTC-USD' GROUP BY h.id, day
"""

STREAM_PRICE_MOVE_ALERTS = f"""
WITH {_LATEST_CANDLES_CTES}
SELECT id, timestamp, close, prev_close, 100 * (close - prev_close) / prev_close AS move_pct,
       CASE WHEN ratio > 1 THEN 'up' ELSE 'down' END AS direction
FROM hourly WHERE ratio > 1.03 OR ratio < 0.97
"""

STREAM_BACKFILL_BURSTS = f"""
WITH {CANDLE_MESSAGES_CTES},
pauses AS (
    SELECT *, msg_time > lag(msg_time) OVER (PARTITION BY id ORDER BY msg_time) + to_minutes(30) AS paused FROM sent),
bursts AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY id ORDER BY msg_time) AS burst FROM pauses)
SELECT id, min(msg_time) AS burst_start, max(msg_time) AS burst_end, count(*) AS messages,
       count(DISTINCT timestamp) AS candles, min(timestamp) AS oldest_candle, max(timestamp) AS newest_candle
FROM bursts GROUP BY id, burst
"""

REPLAY_REJECTED_CANDLES = f"""
WITH {CANDLE_MESSAGES_CTES},
repaired AS (
    SELECT *, to_timestamp(CASE
        WHEN id IS NULL THEN NULL
        WHEN {extract_integer(".timestamp")} BETWEEN 1000000000000 AND 9999999999999 THEN {extract_integer(".timestamp")} // 1000
        WHEN json_type(doc, '$.timestamp') = 'DOUBLE' AND {number(".timestamp")} BETWEEN 0 AND 9999999999
            THEN floor({number(".timestamp")}) END) AS timestamp, timestamp IS NOT NULL AS recovered
    FROM candle_feed WHERE reason IS NOT NULL)
SELECT msg_partition, msg_offset, recovered, CASE WHEN recovered THEN id END AS id, timestamp,
       CASE WHEN recovered THEN {number(".close")} END AS close, {utc_date("timestamp")} AS partition_date
FROM repaired
"""
