"""Live tables with one row per pair.

These are streaming aggregations. State is bounded to a few values per pair, so no watermark is needed and late
messages are never dropped. Each batch emits the updated pairs, which are then upserted.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.numbers import is_valid_price
from tickweave.metrics.price_index import rebase_price
from tickweave.sources.tables import ID_BUCKET, ChangelogTable, Load, TableSpec
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import (
    HISTORICAL,
    MARKET,
    MESSAGE_ORDER,
    filter_valid_messages,
)
from tickweave.streaming.runner import StreamJob


class LivePairTable(StreamJob):
    """Maintains the table ``spec`` as a per-pair aggregation of all valid messages."""

    spec: TableSpec
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = ChangelogTable(warehouse, self.spec)

    @abstractmethod
    def summarise(self, messages: DataFrame) -> DataFrame:
        """Aggregate decoded messages into one row per pair."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Repartition to decode on all cores: a topic has few partitions, and a high-volume pair skews one of them.
        repartitioned = messages.repartition(
            messages.sparkSession.sparkContext.defaultParallelism, "msg_offset"
        )
        return self.summarise(filter_valid_messages(self.feed.decode(repartitioned)))

    def store(self, batch: DataFrame, load: Load) -> None:
        self.table.upsert(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveProducts(LivePairTable):
    """Latest status, price and volume for each product."""

    name = "live_products"
    feed = MARKET
    spec = TableSpec(
        name,
        """
        id string, status string, price double, volume_30d double, updated_at timestamp, last_known_price double,
        messages bigint
        """,
        partition_by=ID_BUCKET,
        key=("id",),
    )

    def summarise(self, messages: DataFrame) -> DataFrame:
        version = F.struct(*MESSAGE_ORDER, "status", "price", "volume_30d")
        products = messages.groupBy("id").agg(
            F.max(version).alias("latest"),
            F.max(F.when(F.col("price").isNotNull(), version)).alias("priced"),
            F.count("*").alias("messages"),
        )
        return products.select(
            "id",
            "latest.status",
            "latest.price",
            "latest.volume_30d",
            F.col("latest.msg_time").alias("updated_at"),
            F.col("priced.price").alias("last_known_price"),
            "messages",
        )


class LivePriceIndex(LivePairTable):
    """Each pair's latest close indexed to its earliest close, regardless of arrival or revision order."""

    name = "live_price_index"
    feed = HISTORICAL
    spec = TableSpec(
        name,
        """
        id string, base_timestamp timestamp, base_close double, last_timestamp timestamp, last_close double,
        price_index double
        """,
        partition_by=ID_BUCKET,
        key=("id",),
    )

    def summarise(self, messages: DataFrame) -> DataFrame:
        negated_timestamp = (-F.unix_micros("timestamp")).alias("earliness")
        endpoints = (
            messages.filter(is_valid_price(F.col("close")))
            .groupBy("id")
            .agg(
                F.max(
                    F.struct(negated_timestamp, *MESSAGE_ORDER, "timestamp", "close")
                ).alias("base"),
                F.max(F.struct("timestamp", *MESSAGE_ORDER, "close")).alias("last"),
            )
        )
        return endpoints.select(
            "id",
            *(
                F.col(endpoint)[field].alias(f"{endpoint}_{field}")
                for endpoint in ("base", "last")
                for field in ("timestamp", "close")
            ),
            rebase_price("last.close", "base.close").alias("price_index"),
        )


def stream_current_products(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each product's latest status, price and volume from the market stream."""
    return LiveProducts(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)


def stream_price_index(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain each pair's current price index, rebasing it when a backfill delivers an earlier candle."""
    return LivePriceIndex(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)
