"""DuckDB SQL equivalents of the pipeline jobs."""

from tickweave.functions.sql import bucket_start, utc_date
from tickweave.metrics.sql import PRICE_INDEX
from tickweave.prices.sql import latest_candles_cte
from tickweave.producer.sql import SENT_CANDLES_CTES, ranked_products_ctes
from tickweave.streaming.sql import ALL_MESSAGES_CTES, CANDLE_MESSAGES_CTES

CREATE_WAREHOUSE_TABLES = """
SELECT table_name, partition_date, count(*) AS row_count, count(DISTINCT id) AS pair_count,
       max(ingestion_timestamp) AS last_ingestion
FROM (
    SELECT 'market_data' AS table_name, * FROM market_data
    UNION ALL BY NAME SELECT 'historical_data' AS table_name, * FROM historical_data)
GROUP BY ALL
"""

BACKFILLED_HISTORY = f"""{SENT_CANDLES_CTES},
backfilled_history AS (
    SELECT *, false AS landed FROM historical_data
    UNION ALL
    SELECT message_key, try(to_timestamp(epoch_seconds)), close, ingestion_timestamp, NULL, true
    FROM sent_candles WHERE epoch_seconds BETWEEN 0 AND 9999999999)"""

END_TO_END_PRICE_INDICES = f"""
WITH {BACKFILLED_HISTORY},
marked AS (SELECT *, bool_or(landed) OVER (PARTITION BY id, timestamp) AS backfilled FROM backfilled_history),
{latest_candles_cte("marked")}
SELECT id, timestamp, close, {PRICE_INDEX}, backfilled FROM candles
"""

END_TO_END_TRADING_ACTIVITY = f"""
WITH {ranked_products_ctes()},
loaded AS (
    SELECT *, count(DISTINCT {utc_date("run_time")}) OVER (PARTITION BY id) AS days_loaded FROM ranked WHERE rank <= 20)
SELECT run_time, id, rank, notional, notional / nullif(sum(notional) OVER (), 0) AS share, days_loaded
FROM loaded WHERE run_time = (SELECT max(run_time) FROM loaded)
"""

CONSUME_RESTART_RECOVERY = f"""
WITH {CANDLE_MESSAGES_CTES}
SELECT id, count(*) AS row_count, count(msg_offset) AS appended, count(DISTINCT timestamp) AS candles,
       count(*) FILTER (isfinite(close)) AS priced, max(timestamp) AS last_timestamp
FROM (SELECT * FROM historical_data UNION ALL BY NAME SELECT * FROM sent) GROUP BY id
"""

CONSUMER_LOAD_REPORT = f"""
WITH {ALL_MESSAGES_CTES},
minutes AS (
    SELECT topic, {bucket_start("msg_time", 60)} AS minute_start, count(*) - count(reason) AS stored,
           count(reason) AS rejected, min(msg_time) AS earliest, max(msg_time) AS latest
    FROM messages GROUP BY ALL)
SELECT topic, minute_start, stored, rejected, (sum(stored) OVER in_order)::BIGINT AS total_stored,
       coalesce(earliest > lag(latest) OVER in_order + to_seconds(300), false) AS after_silence
FROM minutes WINDOW in_order AS (PARTITION BY topic ORDER BY minute_start)
"""
