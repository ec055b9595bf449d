"""Default job settings. Each can be overridden by a keyword argument or a command-line flag."""

BENCHMARK = "BTC-USD"
QUOTE_CURRENCY = "USD"
TOP_PRODUCTS = 20

MARKET_TOPIC = "market-data"
DATASET = "market"
CONSUMER_GROUP_SUFFIX = "consumer"

# Streaming trigger interval, and the maximum micro-batch sizes when processing a backlog.
FLUSH_SECONDS = 60
MESSAGES_PER_BATCH = 10_000_000
FILES_PER_BATCH = 1000

# Upsert target tables are also partitioned by a hash of the pair ID. Larger markets need more buckets.
ID_BUCKETS = 4

# Number of micro-batches between compactions of a stream's change tables.
BATCHES_PER_COMPACTION = 60

BACKFILL_DAYS = 365
REQUEST_DAYS = 7

# Rolling window frames include the current candle and this many preceding rows.
VOLATILITY_WINDOW = 7
BETA_WINDOW = 30

# Daily, weekly and monthly horizons, in days.
HORIZONS = (1, 7, 30)

# Candle granularities supported by the exchange, in seconds.
GRANULARITIES = {
    "ONE_MINUTE": 60,
    "FIVE_MINUTE": 300,
    "FIFTEEN_MINUTE": 900,
    "ONE_HOUR": 3600,
    "SIX_HOUR": 21600,
    "ONE_DAY": 86400,
}
