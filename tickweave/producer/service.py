"""Producer batch job that runs the backfill, then the snapshot. It exits when done, so any scheduler can run it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.producer.backfill import publish_backfill
from tickweave.producer.landed import ProductResponses
from tickweave.producer.selection import (
    DEFAULT_SELECTION,
    SelectionSettings,
    candidates,
    select_top_candidates,
)
from tickweave.producer.snapshot import publish_snapshot
from tickweave.session import materialize
from tickweave.sources.inputs import read_payloads
from tickweave.sources.topics import Topic, Topics
from tickweave.sources.warehouse import Warehouse

COUNT_COLUMNS = (
    "candles_sent",
    "responses_skipped",
    "products_listed",
    "products_eligible",
    "products_sent",
)


class BackfillError(RuntimeError):
    """Raised when the backfill fails. ``report`` holds the counts for the rest of the run."""

    def __init__(self, report: DataFrame):
        super().__init__("The backfill failed; the rest of the run was carried out")
        self.report = report


def producer_service_run(
    spark: SparkSession,
    data_dir: str,
    *,
    backfill: bool = True,
    snapshot: bool = True,
    since: datetime | None = None,
    selection: SelectionSettings = DEFAULT_SELECTION,
    topics: Topics | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the backfill, then the snapshot, and return per-run counts for both topics.

    Current prices take priority over historical ones, so the snapshot is published even if the backfill fails.
    The failure is raised afterwards as a :class:`BackfillError`.
    """
    topics = topics or Topics.scratch(spark)
    counts = spark.range(0).withColumns(
        {
            "run_time": F.timestamp_seconds("id"),
            **dict.fromkeys(COUNT_COLUMNS, F.lit(0)),
        }
    )
    backfill_error = None
    if backfill:
        try:
            responses = read_payloads(spark, data_dir, "candle_responses", since)
            step_counts = _send_backfill(
                responses, topics.historical, warehouse or Warehouse.scratch(spark)
            )
        except Exception as error:
            backfill_error = error
        else:
            counts = counts.unionByName(step_counts, allowMissingColumns=True)
    if snapshot:
        step_counts = _send_snapshot(
            ProductResponses.read(spark, data_dir, since), selection, topics.market
        )
        counts = counts.unionByName(step_counts, allowMissingColumns=True)
    report = counts.groupBy("run_time").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS)
    )
    if backfill_error:
        raise BackfillError(report) from backfill_error
    return report


def _send_backfill(
    responses: DataFrame, topic: Topic, warehouse: Warehouse
) -> DataFrame:
    return publish_backfill(responses, topic, warehouse).select(
        "run_time",
        F.array_size("candles").alias("candles_sent"),
        F.col("reason").isNotNull().cast("int").alias("responses_skipped"),
    )


def _send_snapshot(
    responses: ProductResponses, selection: SelectionSettings, topic: Topic
) -> DataFrame:
    candidate_products = materialize(candidates(responses, selection))
    published = publish_snapshot(
        select_top_candidates(candidate_products, selection.limit),
        responses.listings,
        topic,
    )
    candidate_counts = candidate_products.select(
        "run_time",
        F.lit(1).alias("products_listed"),
        F.col("volume_30d").isNotNull().cast("int").alias("products_eligible"),
    )
    return (
        responses.listings.select("run_time")
        .unionByName(candidate_counts, allowMissingColumns=True)
        .unionByName(
            published.select("run_time", F.lit(1).alias("products_sent")),
            allowMissingColumns=True,
        )
    )
