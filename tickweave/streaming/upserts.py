"""Deduplicated candle and daily snapshot tables, upserted from historical rows and topic messages.

A merge keeps the highest-ranked version of each key. It is idempotent and independent of batch order, which is enough
to make restarts safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.numbers import finite_or_null
from tickweave.functions.times import utc_date
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.candles import CANDLE_KEY, DELIVERY_ORDER
from tickweave.prices.snapshots import SNAPSHOT_KEY, SNAPSHOT_ORDER, dated_snapshots
from tickweave.session import cached
from tickweave.sources.inputs import read_history, read_snapshots
from tickweave.sources.tables import ID_BUCKET, KeyedTable, Load, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import HISTORICAL, MARKET, filter_valid_messages
from tickweave.streaming.runner import StreamJob

_ORIGIN_COLUMNS_DDL = """
    from_history boolean COMMENT 'This version is a stored row and not a message',
    in_history boolean COMMENT 'Some version of this key is a stored row'
"""


class UpsertJob(StreamJob):
    """Upserts a feed into the table ``spec``, keeping the highest version by ``order``. Historical rows win ties."""

    spec: TableSpec
    order: tuple[str, ...]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = KeyedTable(warehouse, self.spec)

    def clean(self, df: DataFrame) -> DataFrame:
        """Normalize historical rows and decoded messages so they can be compared."""
        return df

    def merge_history(self, history: DataFrame) -> None:
        """Merge historical rows from the feed's append-only table."""
        self.table.merge(self._versions(history, from_history=True), self._keep_winners)

    def store(self, batch: DataFrame, load: Load) -> None:
        with cached(
            self._versions(
                filter_valid_messages(self.decode(batch)), from_history=False
            )
        ) as versions:
            self.table.merge(versions, self._keep_winners)

    def result(self) -> DataFrame:
        action = (
            F.when(F.col("from_history"), "kept")
            .when(F.col("in_history"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read()
            .withColumn("action", action)
            .drop("from_history", "in_history")
        )

    def _versions(self, df: DataFrame, from_history: bool) -> DataFrame:
        origin_columns = {
            "from_history": F.lit(from_history),
            "in_history": F.lit(from_history),
        }
        return (
            self.clean(df).withColumns(origin_columns).select(*self.table.schema.names)
        )

    def _keep_winners(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        order_columns = [*self.order, "from_history"]
        other_columns = [
            name
            for name in existing.columns
            if name not in (*self.spec.key, *order_columns, "in_history")
        ]
        versions = existing.unionByName(incoming)
        return deduplicate_by_key(
            versions,
            self.spec.key,
            order_columns + other_columns,
            in_history=F.bool_or("in_history"),
        )


class CandleUpsert(UpsertJob):
    """Keeps the latest version of each candle, partitioned by the UTC date of its timestamp."""

    name = "current_candles"
    feed = HISTORICAL
    spec = TableSpec(
        name,
        f"{schemas.HISTORICAL_DATA}, {_ORIGIN_COLUMNS_DDL}",
        f"partition_date, {ID_BUCKET}",
        key=CANDLE_KEY,
    )
    order = DELIVERY_ORDER

    def clean(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "close": finite_or_null(F.col("close")),
                "partition_date": utc_date("timestamp"),
            }
        )


class SnapshotUpsert(UpsertJob):
    """Keeps the latest snapshot per pair and day."""

    name = "daily_snapshots"
    feed = MARKET
    spec = TableSpec(
        name,
        f"{schemas.MARKET_DATA}, {_ORIGIN_COLUMNS_DDL}",
        "partition_date",
        MARKET.table.cluster_by,
        SNAPSHOT_KEY,
    )
    order = SNAPSHOT_ORDER

    def clean(self, df: DataFrame) -> DataFrame:
        return dated_snapshots(df)


def upsert_candles(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the candle topic into the history, and label each candle as kept, updated or inserted."""
    job = CandleUpsert(warehouse or Warehouse.scratch(spark))
    job.merge_history(read_history(spark, data_dir))
    return job.drain_input(data_dir)


def upsert_market_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the market topic into the snapshots, keeping one row per pair and day."""
    job = SnapshotUpsert(warehouse or Warehouse.scratch(spark))
    job.merge_history(read_snapshots(spark, data_dir))
    return job.drain_input(data_dir).select(
        *SNAPSHOT_KEY, "volume_30d", "price", "ingestion_timestamp", "action"
    )
