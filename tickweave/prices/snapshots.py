"""Product snapshots deduplicated per pair and day, and each day's top pairs by notional volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.defaults import QUOTE_CURRENCY, TOP_PRODUCTS
from tickweave.functions.numbers import finite_or_null, traded_value
from tickweave.operators.ranking import top_per_group
from tickweave.operators.versions import deduplicate_by_key

SNAPSHOT_KEY = ("id", "partition_date")

# Keep the latest snapshot of each day, breaking ties by higher price, then higher volume.
SNAPSHOT_ORDER = ("ingestion_timestamp", "price", "volume_30d")


def dated_snapshots(market: DataFrame, quote_currency: str = "") -> DataFrame:
    """Return snapshots with a partition date, optionally for one quote currency. Non-finite values become null."""
    if quote_currency:
        market = market.filter(F.col("quote_currency") == quote_currency)
    dated = market.filter(F.col("partition_date").isNotNull())
    return dated.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("price", "volume_30d")}
    )


def daily_snapshots(
    market: DataFrame, quote_currency: str = QUOTE_CURRENCY
) -> DataFrame:
    """Return the latest snapshot for each pair and day, with its traded value as ``notional``."""
    latest = deduplicate_by_key(
        dated_snapshots(market, quote_currency), SNAPSHOT_KEY, SNAPSHOT_ORDER
    )
    return latest.withColumn("notional", traded_value())


def latest_day_snapshots(
    market: DataFrame, quote_currency: str = QUOTE_CURRENCY
) -> DataFrame:
    """Return :func:`daily_snapshots` for the most recent day. The date filter is pushed down to the scan."""
    latest_day = (
        dated_snapshots(market, quote_currency).agg(F.max("partition_date")).scalar()
    )
    return daily_snapshots(
        market.filter(F.col("partition_date") == latest_day), quote_currency
    )


def top_pairs_by_notional(
    snapshots: DataFrame, limit: int = TOP_PRODUCTS, date_column: str = "partition_date"
) -> DataFrame:
    """Return each day's top ``limit`` pairs by ``notional``, with their rank as ``position``."""
    return top_per_group(
        snapshots, [date_column], [F.desc("notional"), "id"], limit, "position"
    )


def with_notional_share(top_pairs: DataFrame, group_column: str) -> DataFrame:
    """Add each row's ``share`` of the total ``notional`` in its group."""
    return top_pairs.withColumn(
        "share",
        F.try_divide(
            "notional", F.sum("notional").over(Window.partitionBy(group_column))
        ),
    )
