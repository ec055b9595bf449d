"""DuckDB SQL equivalents of the producer jobs."""

from tickweave.functions.sql import (
    is_path_missing,
    parse_json_document,
    extract_integer,
    number,
    string,
)

LISTINGS_CTE = f"""
listings AS (
    SELECT *, {string(".id")} AS id, {string(".base_currency")} AS base_currency,
           {string(".quote_currency")} AS quote_currency, {string(".display_name")} AS display_name,
           {string(".status")} AS status
    FROM (SELECT listing_id, run_time, {parse_json_document("body")} AS doc FROM product_listings))"""


def _latest_responses_subquery(table: str) -> str:
    return f"""(
        SELECT run_time, product_id AS id, CASE WHEN http_status = 200 THEN {parse_json_document("body")} END AS doc FROM {table}
        QUALIFY row_number() OVER (PARTITION BY run_time, product_id ORDER BY response_id DESC) = 1)"""


PRICES_CTE = f"""
prices AS (
    SELECT run_time, id,
           CASE WHEN {is_path_missing(".price")} AND len(json_keys(doc)) > 0 THEN 0 ELSE {number(".price")} END AS price
    FROM {_latest_responses_subquery("ticker_responses")})"""


def ranked_products_ctes(
    candidates: str = "listings WHERE quote_currency = 'USD'",
) -> str:
    """Build CTEs ending in ``ranked``, which ranks candidates with a non-null volume by descending traded value."""
    return f"""{LISTINGS_CTE}, {PRICES_CTE},
volumes AS (
    SELECT run_time, id, CASE WHEN {is_path_missing(".volume_30day")} THEN 0 ELSE {number(".volume_30day")} END AS volume_30d
    FROM {_latest_responses_subquery("stats_responses")} WHERE doc IS NOT NULL),
listed AS (
    SELECT * FROM (SELECT * FROM {candidates}) WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY run_time, id ORDER BY listing_id) = 1),
valued AS (
    SELECT *, volume_30d * coalesce(price, 0) AS notional
    FROM listed JOIN volumes USING (run_time, id) LEFT JOIN prices USING (run_time, id) WHERE volume_30d IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_time ORDER BY notional DESC, listing_id) AS rank FROM valued)"""


CANDLE_ENTRIES_CTES = f"""
answers AS (
    SELECT * EXCLUDE (body), CASE WHEN http_status = 200 THEN ({parse_json_document("body", "ARRAY")})::JSON[] END AS entries
    FROM candle_responses),
entries AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS doc, generate_subscripts(entries, 1) - 1 AS position FROM answers)"""

SENT_CANDLES_CTES = f"""{CANDLE_ENTRIES_CTES},
good AS (
    SELECT response_id FROM answers WHERE entries IS NOT NULL
    EXCEPT SELECT response_id FROM entries WHERE coalesce(json_array_length(doc), 0) < 5),
sent_candles AS (
    SELECT response_id, position::INT AS position, product_id AS message_key, {extract_integer("[0]")} AS epoch_seconds,
           {number("[4]")} AS close, fetched_at AS ingestion_timestamp
    FROM entries SEMI JOIN good USING (response_id))"""

DAILY_SNAPSHOT_PUBLISH = f"""
WITH {ranked_products_ctes()}
SELECT run_time, id AS message_key, base_currency, display_name, status, volume_30d, price, rank
FROM ranked WHERE rank <= 20
"""

_CAPPED_CANDIDATES_SUBQUERY = """(
    SELECT *, row_number() OVER (PARTITION BY run_time ORDER BY listing_id) AS position
    FROM listings WHERE quote_currency = 'USD' QUALIFY position <= 200)"""

TOP_PRODUCTS_CANDIDATE_CAP = f"""
WITH {ranked_products_ctes(_CAPPED_CANDIDATES_SUBQUERY)}
SELECT run_time, id, position, notional, rank FROM ranked WHERE rank <= 20
"""

RANK_ALL_PRODUCTS = f"""
WITH {ranked_products_ctes("listings")}
SELECT run_time, id, quote_currency, notional, rank,
       row_number() OVER (PARTITION BY run_time, quote_currency ORDER BY rank) AS quote_rank
FROM ranked
"""

LOAD_LANDED_LISTINGS = f"""
WITH {LISTINGS_CTE}
SELECT listing_id, run_time, row_number() OVER (PARTITION BY run_time ORDER BY listing_id) AS position,
       doc IS NOT NULL AS readable, id, base_currency, quote_currency, display_name, status,
       {number(".quote_increment")} AS quote_increment,
       CASE WHEN doc IS NOT NULL AND {is_path_missing(".id")} THEN 'unknown' ELSE nullif(id, '') END AS message_key
FROM listings
"""

BACKFILL_CANDLES_PUBLISH = f"WITH {SENT_CANDLES_CTES} SELECT * FROM sent_candles"

PRODUCER_SERVICE_RUN = f"""
WITH {SENT_CANDLES_CTES}, {ranked_products_ctes()}
SELECT run_time,
       (SELECT count(*) FROM entries e JOIN good USING (response_id) WHERE e.run_time = r.run_time) AS candles_sent,
       (SELECT count(*) FROM answers a ANTI JOIN good USING (response_id) WHERE a.run_time = r.run_time)
           AS responses_skipped,
       (SELECT count(*) FROM listed l WHERE l.run_time = r.run_time) AS products_listed,
       (SELECT count(*) FROM ranked k WHERE k.run_time = r.run_time) AS products_eligible,
       (SELECT count(*) FROM ranked k WHERE k.run_time = r.run_time AND rank <= 20) AS products_sent
FROM (SELECT run_time FROM product_listings UNION SELECT run_time FROM candle_responses) r
"""
