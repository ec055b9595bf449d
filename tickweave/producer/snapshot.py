"""Daily snapshot job that publishes each run's most traded products to the market topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.json_values import (
    JSON_OBJECT_SCHEMA,
    encode_json,
    object_entries,
    with_parsed_json,
)
from tickweave.operators.joins import broadcast_if_small
from tickweave.producer.landed import ProductResponses
from tickweave.producer.selection import (
    DEFAULT_SELECTION,
    SelectionSettings,
    select_top_products,
)
from tickweave.progress import report
from tickweave.session import materialize
from tickweave.sources.topics import Topic, Topics, message_columns


def build_snapshot_messages(top_products: DataFrame) -> DataFrame:
    """Build one message per selected product, keyed by id, merging its full listing ``body`` with its metrics.

    The run time is used as the ingestion timestamp so that republishing a run produces identical messages.
    """
    metrics = F.struct(
        "volume_30d", "price", "rank", F.col("run_time").alias("ingestion_timestamp")
    )
    listing_entries = F.filter(
        object_entries(F.col("json")),
        lambda entry: ~F.map_contains_key("figures", entry["key"]),
    )
    value = encode_json(F.map_concat(F.map_from_entries(listing_entries), "figures"))
    return (
        with_parsed_json(top_products, F.col("body"), JSON_OBJECT_SCHEMA)
        .withColumn("figures", F.from_json(encode_json(metrics), JSON_OBJECT_SCHEMA))
        .select(*message_columns(F.col("run_time"), F.col("id"), value))
    )


def publish_snapshot(
    top_products: DataFrame, listings: DataFrame, topic: Topic
) -> DataFrame:
    """Publish selected products, report the count, and return them. Listing bodies are joined only at this step."""
    top_products = materialize(top_products)
    product_count = top_products.count()
    enriched = listings.select("listing_id", "body").join(
        broadcast_if_small(top_products, product_count), "listing_id"
    )
    report(
        f"Sent {topic.publish(build_snapshot_messages(enriched))} of {product_count} products to {topic.name}"
    )
    return top_products


def daily_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    selection: SelectionSettings = DEFAULT_SELECTION,
    topics: Topics | None = None,
) -> DataFrame:
    """Publish each run's most traded products to the market topic and return one row per message."""
    topics = topics or Topics.scratch(spark)
    columns = ("base_currency", "display_name", "status")
    responses = ProductResponses.read(spark, data_dir, since)
    published = publish_snapshot(
        select_top_products(responses, selection, *columns),
        responses.listings,
        topics.market,
    )
    return published.select(
        "run_time",
        F.col("id").alias("message_key"),
        *columns,
        "volume_30d",
        "price",
        "rank",
    )
