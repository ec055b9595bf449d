"""DuckDB SQL queries for the cleaned price series."""

from tickweave.functions.sql import (
    bucket_start,
    finite_or_null,
    extract_integer,
    number,
    utc_date,
)
from tickweave.producer.sql import CANDLE_ENTRIES_CTES, LISTINGS_CTE, PRICES_CTE


def latest_candles_cte(deliveries: str) -> str:
    """Build the ``candles`` CTE, which selects the latest delivery of each candle."""
    return f"""
candles AS (
    SELECT *, count(*) OVER (PARTITION BY id, timestamp) AS deliveries
    FROM (SELECT * REPLACE ({finite_or_null("close")} AS close) FROM {deliveries})
    QUALIFY row_number() OVER (
        PARTITION BY id, timestamp
        ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC NULLS LAST, partition_date DESC NULLS LAST) = 1)"""


CANDLES_CTE = latest_candles_cte("historical_data")

SERIES_WINDOW = "PARTITION BY id ORDER BY timestamp"

PRICED_CTE = """
priced AS (
    SELECT id, timestamp, close FROM historical_data WHERE isfinite(close) AND close > 0
    QUALIFY row_number() OVER (
        PARTITION BY id, timestamp ORDER BY ingestion_timestamp DESC NULLS LAST, close DESC) = 1)"""

DAILY_CTES = f"""{PRICED_CTE},
closes AS (SELECT id, {utc_date("timestamp")} AS day, arg_max(close, timestamp) AS close FROM priced GROUP BY ALL),
returns AS (
    SELECT t.id, t.day, t.close / y.close - 1 AS daily_return
    FROM closes t JOIN closes y ON t.id = y.id AND t.day = y.day + 1),
matched AS (
    SELECT r.*, b.daily_return AS btc_return FROM returns r JOIN returns b ON r.day = b.day AND b.id = 'BTC-USD')"""

SNAPSHOTS_CTES = f"""
snapshots AS (
    SELECT *, coalesce(volume_30d * price, 0) AS notional
    FROM (
        SELECT id, partition_date, ingestion_timestamp, {finite_or_null("price")} AS price, {finite_or_null("volume_30d")} AS volume_30d
        FROM market_data WHERE quote_currency = 'USD' AND partition_date IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY id, partition_date
        ORDER BY ingestion_timestamp DESC NULLS LAST, price DESC NULLS LAST, volume_30d DESC NULLS LAST) = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY notional DESC, id)::INT AS position,
           partition_date = max(partition_date) OVER () AS is_latest
    FROM snapshots)"""

DEDUP_CANDLES = f"""
WITH {CANDLES_CTE}
SELECT id, timestamp, close, ingestion_timestamp, {utc_date("timestamp")} AS partition_date, deliveries FROM candles
"""

RESAMPLE_CLOSES = f"""
WITH {CANDLES_CTE}
SELECT id, granularity, {bucket_start("timestamp", "length")} AS bucket_start, arg_max(close, timestamp) AS close,
       count(*) AS candles
FROM candles, (
    VALUES ('ONE_MINUTE', 60), ('FIVE_MINUTE', 300), ('FIFTEEN_MINUTE', 900), ('ONE_HOUR', 3600), ('SIX_HOUR', 21600),
           ('ONE_DAY', 86400)) AS granularities(granularity, length)
WHERE close IS NOT NULL GROUP BY ALL
"""

FILL_HOURLY_CLOSES = f"""
WITH {PRICED_CTE},
spans AS (
    SELECT id, ceil(epoch(min(timestamp)) / 3600)::BIGINT AS low, floor(epoch(max(timestamp)) / 3600)::BIGINT AS high
    FROM priced GROUP BY id),
grid AS (SELECT id, to_timestamp(3600 * unnest(generate_series(low, high))) AS hour_start FROM spans)
SELECT g.id, hour_start, close, timestamp AS source_timestamp, timestamp <> hour_start AS filled
FROM grid g ASOF JOIN priced p ON g.id = p.id AND hour_start >= timestamp
WHERE hour_start < timestamp + to_hours(24)
"""

DAILY_BARS_FROM_RESPONSES = f"""
WITH {CANDLE_ENTRIES_CTES},
typed AS (
    SELECT *, {extract_integer("[0]")} AS time, {number("[1]")} AS low, {number("[2]")} AS high, {number("[3]")} AS open,
           {number("[4]")} AS close, {number("[5]")} AS volume
    FROM entries WHERE json_array_length(doc) = 6),
sound AS (
    SELECT * FROM typed
    WHERE time BETWEEN 0 AND 9999999999 AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
      AND volume >= 0
    QUALIFY row_number() OVER (PARTITION BY product_id, granularity, time ORDER BY response_id DESC, position) = 1)
SELECT product_id, granularity, {utc_date("to_timestamp(time)")} AS day, arg_min(open, time) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, time) AS close, sum(volume) AS volume,
       sum(close * volume) / nullif(sum(volume), 0) AS vwap, count(*) AS candles
FROM sound GROUP BY ALL
"""

USD_PRICES_VIA_CROSS_RATES = f"""
WITH RECURSIVE {LISTINGS_CTE}, {PRICES_CTE},
products AS (
    SELECT * FROM (
        SELECT * FROM listings WHERE id <> '' AND base_currency <> '' AND quote_currency <> ''
        QUALIFY row_number() OVER (PARTITION BY run_time, id ORDER BY listing_id) = 1)
    JOIN prices USING (run_time, id) WHERE price > 0),
reached(run_time, currency, hops, via_id, usd_price) USING KEY (run_time, currency) AS (
    SELECT DISTINCT run_time, 'USD', 0, NULL::VARCHAR, 1::DOUBLE FROM products
    UNION ALL
    SELECT p.run_time, p.base_currency, min(r.hops) + 1, min(p.id), arg_min(p.price * r.usd_price, p.id)
    FROM products p JOIN reached r ON p.run_time = r.run_time AND p.quote_currency = r.currency
    ANTI JOIN recurring.reached known ON p.run_time = known.run_time AND p.base_currency = known.currency
    GROUP BY p.run_time, p.base_currency)
SELECT * FROM reached WHERE hops > 0
"""
