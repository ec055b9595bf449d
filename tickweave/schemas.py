"""Explicit schemas for the landed responses, the topics and the two warehouse tables. No schema is inferred."""

HISTORICAL_DATA = """
    id string NOT NULL COMMENT 'The pair, as BASE-QUOTE',
    timestamp timestamp NOT NULL COMMENT 'Start of the candle',
    close double COMMENT 'Last price of the candle, in the quote currency',
    ingestion_timestamp timestamp COMMENT 'When the producer sent the candle',
    partition_date date COMMENT 'UTC date of the candle'
"""

MARKET_DATA = """
    id string NOT NULL COMMENT 'The pair, as BASE-QUOTE',
    base_currency string COMMENT 'The asset that is traded',
    quote_currency string COMMENT 'The currency it is priced in',
    display_name string COMMENT 'The name that the exchange shows',
    status string COMMENT 'online, offline or delisted',
    volume_30d double COMMENT 'Base units traded in the last 30 days',
    price double COMMENT 'Spot price in the quote currency',
    rank bigint COMMENT 'Place by traded value in the run that sent the row',
    ingestion_timestamp timestamp COMMENT 'When the producer sent the snapshot',
    partition_date date COMMENT 'UTC date of the snapshot'
"""

MESSAGES = "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key binary, msg_value binary"

REJECTED_MESSAGES = """
    topic string, msg_partition int, msg_offset bigint, reason string, message_key string, msg_value binary,
    partition_date date
"""

PRODUCT_LISTINGS = "listing_id bigint, run_time timestamp, body string"

PRODUCT_RESPONSES = """
    response_id bigint, run_time timestamp, product_id string, fetched_at timestamp, http_status int, body string
"""

CANDLE_RESPONSES = """
    response_id bigint, run_time timestamp, product_id string, start_time timestamp, end_time timestamp,
    granularity int, fetched_at timestamp, http_status int, body string
"""

INPUTS = {
    "historical_data": HISTORICAL_DATA,
    "market_data": MARKET_DATA,
    "candle_messages": MESSAGES,
    "market_messages": MESSAGES,
    "product_listings": PRODUCT_LISTINGS,
    "stats_responses": PRODUCT_RESPONSES,
    "ticker_responses": PRODUCT_RESPONSES,
    "candle_responses": CANDLE_RESPONSES,
}
