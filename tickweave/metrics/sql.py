"""DuckDB SQL implementations of the metrics."""

from tickweave.functions.sql import beta, correlation, deviation, utc_date
from tickweave.prices.sql import CANDLES_CTE, DAILY_CTES, PRICED_CTE, SERIES_WINDOW

PRICE_INDEX = (
    f"100 * close / nullif(first_value(close) OVER ({SERIES_WINDOW}), 0) AS price_index"
)

_WINDOW_8_ROWS = f"OVER ({SERIES_WINDOW} ROWS 7 PRECEDING)"
_WINDOW_31_ROWS = f"OVER ({SERIES_WINDOW} ROWS 30 PRECEDING)"

VOLATILITY = f"""
    {deviation("close", _WINDOW_8_ROWS)} AS volatility_7d,
    volatility_7d / nullif(avg(close) {_WINDOW_8_ROWS}, 0) AS coefficient_variation_7d,
    100 * (max(close) {_WINDOW_8_ROWS} - min(close) {_WINDOW_8_ROWS}) / nullif(min(close) {_WINDOW_8_ROWS}, 0) AS price_range_7d"""

_RETURNS_CTES = f"""{CANDLES_CTE},
steps AS (
    SELECT *, lag(close) OVER ({SERIES_WINDOW}) AS prev_close, lag(timestamp) OVER ({SERIES_WINDOW}) AS prev_timestamp,
           (close - prev_close) / nullif(prev_close, 0) AS daily_return
    FROM candles QUALIFY prev_close IS NOT NULL),
paired AS (
    SELECT s.*, b.daily_return AS btc_return
    FROM steps s JOIN steps b ON s.timestamp = b.timestamp AND b.id = 'BTC-USD')"""


def _trailing_days_window(days: int) -> str:
    return f"OVER (PARTITION BY id ORDER BY epoch_us(timestamp) RANGE {days * 86_400_000_000} PRECEDING)"


PRICE_INDICES = f"WITH {CANDLES_CTE} SELECT id, timestamp, close, {PRICE_INDEX}, partition_date FROM candles"

VOLATILITY_METRICS = f"WITH {CANDLES_CTE} SELECT id, timestamp, close, {VOLATILITY}, partition_date FROM candles"

BETA_METRICS = f"""
WITH {_RETURNS_CTES}
SELECT id, timestamp, close, daily_return, btc_return, {beta("daily_return", "btc_return", _WINDOW_31_ROWS)} AS beta_30d,
       partition_date
FROM paired
"""

TRANSFORM_ALL_METRICS = f"""
SELECT p.id, p.timestamp, p.close, price_index, volatility_7d, coefficient_variation_7d, price_range_7d,
       b.id IS NOT NULL AS in_beta, daily_return, btc_return, beta_30d
FROM ({PRICE_INDICES}) p JOIN ({VOLATILITY_METRICS}) v USING (id, timestamp)
LEFT JOIN ({BETA_METRICS}) b ON p.id = b.id AND p.timestamp = b.timestamp
"""

INCREMENTAL_METRICS_REFRESH = f"""
WITH {CANDLES_CTE},
earlier AS (
    SELECT DISTINCT id, timestamp, true AS known FROM historical_data
    WHERE ingestion_timestamp IS NULL
       OR ingestion_timestamp <= (SELECT max(ingestion_timestamp) - to_hours(168) FROM historical_data))
SELECT id, timestamp, close, {PRICE_INDEX}, {deviation("close", _WINDOW_8_ROWS)} AS volatility_7d, known IS NULL AS is_new
FROM candles LEFT JOIN earlier USING (id, timestamp)
"""

ROLLING_MEAN_PRICE = f"""
WITH {CANDLES_CTE}
SELECT id, timestamp, {utc_date("timestamp")} AS candle_date, row_number() OVER ({SERIES_WINDOW}) AS row_num,
       avg(close) {_WINDOW_8_ROWS} AS avg_price_7d, min(close) {_WINDOW_8_ROWS} AS min_price_7d, max(close) {_WINDOW_8_ROWS} AS max_price_7d
FROM candles
"""

SIMPLE_RETURNS = f"""
WITH {_RETURNS_CTES}
SELECT id, timestamp, close, prev_close, daily_return AS simple_return,
       (epoch_us(timestamp) - epoch_us(prev_timestamp)) // 1000000 AS elapsed_seconds
FROM steps
"""

ROLLING_BENCHMARK_CORRELATION = f"""
WITH {_RETURNS_CTES}
SELECT id, timestamp, {correlation("daily_return", "btc_return", _WINDOW_31_ROWS)} AS correlation,
       {deviation("daily_return", _WINDOW_31_ROWS)} AS crypto_stddev, {deviation("btc_return", _WINDOW_31_ROWS)} AS btc_stddev
FROM paired
"""

VOLATILITY_CALENDAR_WINDOWS = f"""
WITH {CANDLES_CTE}
SELECT id, timestamp,
       {deviation("close", _trailing_days_window(1))} AS volatility_1d,
       {deviation("close", _trailing_days_window(7))} AS volatility_7d,
       {deviation("close", _trailing_days_window(30))} AS volatility_30d,
       volatility_1d / nullif(avg(close) {_trailing_days_window(1)}, 0) AS coefficient_variation_1d,
       volatility_7d / nullif(avg(close) {_trailing_days_window(7)}, 0) AS coefficient_variation_7d,
       volatility_30d / nullif(avg(close) {_trailing_days_window(30)}, 0) AS coefficient_variation_30d
FROM candles
"""

BETA_CALENDAR_WINDOWS = f"""
WITH {_RETURNS_CTES}
SELECT id, timestamp,
       {beta("daily_return", "btc_return", _trailing_days_window(1))} AS beta_1d,
       {beta("daily_return", "btc_return", _trailing_days_window(7))} AS beta_7d,
       {beta("daily_return", "btc_return", _trailing_days_window(30))} AS beta_30d
FROM paired
"""

BETA_ON_DAILY_CLOSES = f"""
WITH {DAILY_CTES}
SELECT *, count(*) OVER frame AS days, {beta("daily_return", "btc_return", "OVER frame")} AS beta_30d
FROM matched WINDOW frame AS (PARTITION BY id ORDER BY day RANGE INTERVAL 30 DAYS PRECEDING)
"""

UP_DOWN_MARKET_BETA = f"""
WITH {DAILY_CTES}
SELECT id, CASE WHEN btc_return < 0 THEN 'down' ELSE 'up' END AS market, count(*) AS days,
       count(*) FILTER (daily_return > 0) AS days_gained, avg(daily_return) AS mean_return,
       {beta("daily_return", "btc_return")} AS beta
FROM matched GROUP BY id, market
"""

PAIR_RISK_PROFILE = f"""
WITH {DAILY_CTES},
tails AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY daily_return) <= ceil(count(*) OVER (PARTITION BY id) / 20)
           AS in_tail
    FROM returns)
SELECT id, count(*) AS days, sqrt(365) * {deviation("daily_return")} AS annual_volatility,
       365 * avg(daily_return) / nullif(annual_volatility, 0) AS sharpe_ratio,
       max(daily_return) FILTER (in_tail) AS value_at_risk, avg(daily_return) FILTER (in_tail) AS expected_shortfall
FROM tails GROUP BY id HAVING count(*) >= 30
"""

MAX_DRAWDOWN = f"""
WITH {PRICED_CTE},
troughs AS (
    SELECT * FROM (SELECT *, max(close) OVER ({SERIES_WINDOW}) AS peak FROM priced)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY close / peak, timestamp) = 1),
falls AS (SELECT *, CASE WHEN close < peak THEN timestamp END AS trough_time FROM troughs)
SELECT id, 1 - f.close / peak AS max_drawdown,
       max(p.timestamp) FILTER (p.timestamp < trough_time AND p.close = peak) AS peak_time, trough_time,
       min(p.timestamp) FILTER (p.timestamp > trough_time AND p.close >= peak) AS recovery_time
FROM falls f JOIN priced p USING (id) GROUP BY id, f.close, peak, trough_time
"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {DAILY_CTES},
means AS (
    SELECT id, day, avg(close) OVER (pair ROWS 6 PRECEDING) AS fast_mean,
           avg(close) OVER (pair ROWS 29 PRECEDING) AS slow_mean
    FROM closes WINDOW pair AS (PARTITION BY id ORDER BY day) QUALIFY row_number() OVER pair >= 30),
sides AS (
    SELECT *, CASE WHEN fast_mean / slow_mean > 1.000000001 THEN 'above'
                   WHEN fast_mean / slow_mean < 0.999999999 THEN 'below' END AS side
    FROM means)
SELECT id, day, side, fast_mean, slow_mean FROM sides WHERE side IS NOT NULL
QUALIFY side <> lag(side) OVER (PARTITION BY id ORDER BY day)
"""

RELATIVE_STRENGTH_INDEX = f"""
WITH RECURSIVE {DAILY_CTES},
moves AS MATERIALIZED (
    SELECT id, day, row_number() OVER pair - 1 AS step, greatest(close - lag(close) OVER pair, 0) AS gain,
           greatest(lag(close) OVER pair - close, 0) AS loss
    FROM closes WINDOW pair AS (PARTITION BY id ORDER BY day)),
smoothed AS (
    SELECT id, max(day) AS day, max(step) AS step, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE step BETWEEN 1 AND 14 GROUP BY id HAVING count(*) = 14
    UNION ALL
    SELECT m.id, m.day, m.step, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed s JOIN moves m ON m.id = s.id AND m.step = s.step + 1)
SELECT id, day, avg_gain, avg_loss, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM smoothed
"""

BENCHMARK_LEAD_LAG = f"""
WITH {DAILY_CTES}
SELECT r.id, (r.day - b.day)::INT AS lag, count(*) AS days,
       {correlation("r.daily_return", "b.daily_return")} AS correlation
FROM returns r JOIN returns b ON b.id = 'BTC-USD' AND b.day BETWEEN r.day - 3 AND r.day + 3
GROUP BY r.id, lag HAVING count(*) >= 30
"""
