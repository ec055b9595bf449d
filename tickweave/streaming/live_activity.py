"""Trading activity chart data, computed directly from the market stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import QUOTE_CURRENCY, TOP_PRODUCTS
from tickweave.functions.numbers import traded_value
from tickweave.functions.times import utc_date
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.snapshots import top_pairs_by_notional, with_notional_share
from tickweave.session import cached
from tickweave.sources.tables import ChangelogTable, KeyedTable, Load, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import MARKET, MESSAGE_ORDER, filter_valid_messages
from tickweave.streaming.runner import StreamJob


class LiveActivity(StreamJob):
    """Maintains the daily top pairs by notional value, with each pair's notional share.

    A revision can move any pair into or out of the top N, so the latest daily value is stored for every pair. The
    ranking is recomputed from those values for each day affected by a batch.
    """

    name = "live_activity"
    feed = MARKET
    spec = TableSpec(
        name,
        "day date, id string, position int, notional double, share double",
        "day",
        key=("day", "id"),
    )
    values_spec = TableSpec(
        f"{name}_values",
        "id string, msg_time timestamp, msg_partition int, msg_offset bigint, notional double, day date",
        partition_by="day",
        key=("id", "day"),
    )

    def __init__(
        self,
        warehouse: Warehouse,
        limit: int = TOP_PRODUCTS,
        quote_currency: str = QUOTE_CURRENCY,
    ):
        super().__init__(warehouse)
        self.limit = limit
        self.quote_currency = quote_currency
        self.values = ChangelogTable(warehouse, self.values_spec, MESSAGE_ORDER)
        self.table = KeyedTable(warehouse, self.spec)

    def store(self, batch: DataFrame, load: Load) -> None:
        snapshots = filter_valid_messages(self.decode(batch)).filter(
            F.col("quote_currency") == self.quote_currency
        )
        notionals = snapshots.withColumns(
            {"day": utc_date("msg_time"), "notional": traded_value()}
        )
        with cached(
            deduplicate_by_key(notionals, ["id", "day"], [*MESSAGE_ORDER, "notional"])
        ) as latest_notionals:
            self.values.upsert(latest_notionals)
            partitions = self.values.partitions_of(latest_notionals)
        self.table.replace_partitions(
            with_notional_share(
                top_pairs_by_notional(self.values.read(partitions), self.limit, "day"),
                "day",
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


def stream_trading_activity(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process the market stream and return each day's most traded USD pairs with their notional shares."""
    return LiveActivity(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)
