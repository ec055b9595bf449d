"""DuckDB SQL implementations of the reports."""

from tickweave.functions.sql import parse_json_document, number, utc_date
from tickweave.metrics.sql import PRICE_INDEX, PRICE_INDICES, VOLATILITY
from tickweave.prices.sql import CANDLES_CTE, DAILY_CTES, PRICED_CTE, SNAPSHOTS_CTES

_MONTH = f"date_trunc('month', {utc_date('timestamp')})::DATE AS month"

DASHBOARD_YEAR_PERFORMANCE = f"""
SELECT id, timestamp, price_index, id = 'BTC-USD' AS selected FROM ({PRICE_INDICES})
WHERE timestamp >= (SELECT max(timestamp) - to_hours(24 * 365) FROM historical_data)
"""

DASHBOARD_TRADING_ACTIVITY = f"""
WITH {SNAPSHOTS_CTES}
SELECT partition_date, id, position, volume_30d, price, notional, notional / nullif(sum(notional) OVER (), 0) AS share
FROM placed WHERE is_latest AND position <= 20
"""

CHART_DOWNSAMPLE = f"""
WITH {PRICED_CTE},
points AS (SELECT *, date_trunc('week', {utc_date("timestamp")})::DATE AS week_start, {PRICE_INDEX} FROM priced)
SELECT id, timestamp, week_start, price_index FROM points
QUALIFY 1 IN (row_number() OVER (PARTITION BY id, week_start ORDER BY timestamp),
              row_number() OVER (PARTITION BY id, week_start ORDER BY timestamp DESC),
              row_number() OVER (PARTITION BY id, week_start ORDER BY close, timestamp),
              row_number() OVER (PARTITION BY id, week_start ORDER BY close DESC, timestamp))
"""

PAIR_SCREENER = f"""
WITH {SNAPSHOTS_CTES}, {CANDLES_CTE},
latest AS (
    SELECT id, timestamp, {PRICE_INDEX}, {VOLATILITY} FROM candles
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY id))
SELECT id, notional, timestamp AS candle_time, price_index, volatility_7d
FROM placed LEFT JOIN latest USING (id) WHERE is_latest
"""


def _trailing_return_expr(days: int) -> str:
    start_close = f"arg_max(close, timestamp) FILTER (timestamp <= report_time - to_hours({24 * days}))"
    return f"last_close / {start_close} - 1 AS return_{days}d"


TRAILING_RETURNS = f"""
WITH {PRICED_CTE}
SELECT id, max(timestamp) AS last_timestamp, arg_max(close, timestamp) AS last_close,
       {_trailing_return_expr(1)}, {_trailing_return_expr(7)}, {_trailing_return_expr(30)}, {_trailing_return_expr(365)}
FROM (SELECT *, max(timestamp) OVER () AS report_time FROM priced) GROUP BY id
"""

MONTHLY_EXCESS_RETURNS = f"""
WITH {PRICED_CTE},
closes AS (SELECT id, {_MONTH}, arg_max(close, timestamp) AS close FROM priced GROUP BY ALL),
returns AS (
    SELECT t.id, t.month, t.close / p.close - 1 AS monthly_return
    FROM closes t JOIN closes p ON t.id = p.id AND t.month = p.month + INTERVAL 1 MONTH)
SELECT r.*, b.monthly_return AS btc_return, r.monthly_return - b.monthly_return AS excess_return
FROM returns r LEFT JOIN returns b ON r.month = b.month AND b.id = 'BTC-USD'
"""

MOST_VOLATILE_PAIRS = f"""
WITH {PRICED_CTE},
spreads AS (
    SELECT {_MONTH}, id, count(*) AS candles, stddev_samp(close) AS volatility,
           stddev_samp(close) / avg(close) AS coefficient_variation
    FROM priced GROUP BY ALL HAVING count(*) >= 10 AND min(close) < max(close))
SELECT month, id,
       row_number() OVER (PARTITION BY month ORDER BY round(coefficient_variation, 9) DESC, id)::INT AS place,
       candles, volatility, coefficient_variation
FROM spreads QUALIFY place <= 20
"""

PRODUCT_STATUS_HISTORY = """
WITH kept AS (
    SELECT id, ingestion_timestamp AS time, status, display_name FROM market_data WHERE ingestion_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, time ORDER BY status DESC NULLS LAST, display_name DESC NULLS LAST) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time)
              - row_number() OVER (PARTITION BY id, status, display_name ORDER BY time) AS run
    FROM kept)
SELECT id, min(time) AS valid_from, lead(min(time)) OVER (PARTITION BY id ORDER BY min(time)) AS valid_to, status,
       display_name, count(*) AS snapshots
FROM runs GROUP BY id, status, display_name, run
"""

TOP_TWENTY_SPELLS = f"""
WITH {SNAPSHOTS_CTES},
stays AS (
    SELECT *, dense_rank() OVER (ORDER BY partition_date) - row_number() OVER (PARTITION BY id ORDER BY partition_date)
           AS spell
    FROM placed WHERE position <= 20)
SELECT id, min(partition_date) AS first_day, max(partition_date) AS last_day, count(*) AS days,
       min(position) AS best_place, bool_or(is_latest) AS ongoing
FROM stays GROUP BY id, spell
"""

NOTIONAL_WEIGHTED_INDEX = f"""
WITH {SNAPSHOTS_CTES},
traded AS (
    SELECT *, dense_rank() OVER (ORDER BY partition_date) AS day_number,
           row_number() OVER (PARTITION BY partition_date ORDER BY notional DESC, id) AS position
    FROM snapshots WHERE price > 0 AND volume_30d > 0),
steps AS (
    SELECT t.partition_date, count(y.id) AS members,
           coalesce(sum(t.price / y.price * y.notional) / sum(y.notional), 1) AS growth
    FROM traded t LEFT JOIN traded y ON t.id = y.id AND t.day_number = y.day_number + 1 AND y.position <= 20
    GROUP BY ALL)
SELECT *, 100 * product(growth) OVER (ORDER BY partition_date) AS index_level FROM steps
"""

MARKET_BREADTH = f"""
WITH {DAILY_CTES},
ranges AS (
    SELECT *, day - min(day) OVER (PARTITION BY id) AS age, list(close) OVER (
        PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS earlier
    FROM closes LEFT JOIN returns USING (id, day))
SELECT day, count(*) AS pairs, count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners,
       count(*) FILTER (age >= 30 AND close > list_max(earlier)) AS new_highs,
       count(*) FILTER (age >= 30 AND close < list_min(earlier)) AS new_lows
FROM ranges GROUP BY day
"""

TICKER_SPREAD_REPORT = f"""
WITH quotes AS (
    SELECT product_id, {number(".bid")} AS bid, {number(".ask")} AS ask
    FROM (SELECT product_id, {parse_json_document("body")} AS doc FROM ticker_responses WHERE http_status = 200))
SELECT product_id, count(*) AS quotes, count(*) FILTER (bid > ask) AS crossed_quotes,
       avg(20000 * (ask - bid) / (ask + bid)) FILTER (bid <= ask) AS mean_spread_bps,
       max(20000 * (ask - bid) / (ask + bid)) FILTER (bid <= ask) AS max_spread_bps
FROM quotes WHERE bid > 0 AND ask > 0 GROUP BY product_id
"""

BACKTEST_MOMENTUM_PORTFOLIOS = f"""
WITH {PRICED_CTE},
weekly AS (
    SELECT id, date_trunc('week', {utc_date("timestamp")})::DATE AS week, arg_max(close, timestamp) AS close
    FROM priced GROUP BY ALL),
signals AS (
    SELECT last.id, last.week + 7 AS week_start, last.close / old.close AS signal,
           coalesce(held.close / last.close, 1) AS growth
    FROM weekly last JOIN weekly old ON old.id = last.id AND old.week = last.week - 28
    LEFT JOIN weekly held ON held.id = last.id AND held.week = last.week + 7
    WHERE last.week < (SELECT max(week) FROM weekly)),
sorted AS (
    SELECT *, 1 + 5 * (row_number() OVER (PARTITION BY week_start ORDER BY signal DESC, id) - 1)
                  // count(*) OVER (PARTITION BY week_start) AS portfolio
    FROM signals)
SELECT week_start, portfolio::INTEGER AS portfolio, count(*) AS members, avg(growth) AS growth,
       100 * product(avg(growth)) OVER (PARTITION BY portfolio ORDER BY week_start) AS equity
FROM sorted GROUP BY week_start, portfolio
"""
