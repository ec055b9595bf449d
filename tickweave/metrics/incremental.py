"""Incrementally refresh price indices and volatility after each load, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.defaults import VOLATILITY_WINDOW
from tickweave.functions.times import DAY, shifted, utc_week
from tickweave.metrics.price_index import rebase_price, with_price_index
from tickweave.metrics.volatility import with_volatility
from tickweave.operators.blocks import BLOCK, repartition_by_block, with_sized_block
from tickweave.operators.joins import broadcast_if_small
from tickweave.operators.series import mark_periods_to_read
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.candles import (
    CANDLE_KEY,
    DELIVERY_ORDER,
    distribute_latest_candles,
    first_candle,
    latest_candles,
)
from tickweave.session import cached_in_place, materialize
from tickweave.sources.files import drop_scratch_tables, stash
from tickweave.sources.inputs import read_history
from tickweave.sources.tables import ID_BUCKET, KeyedTable, TableSpec
from tickweave.sources.warehouse import Warehouse

CANDLE_METRICS = TableSpec(
    "candle_metrics",
    f"""
    id string, timestamp timestamp, close double, ingestion_timestamp timestamp, price_index double,
    volatility_{VOLATILITY_WINDOW}d double, first_load string, week date
    """,
    partition_by=f"week, {ID_BUCKET}",
    key=CANDLE_KEY,
)

# Per pair and week: a lower bound on the candle count, and the latest version of the first candle.
# Used to determine which weeks a load affects.
WEEK_SUMMARIES = TableSpec(
    "candle_metrics_weeks",
    """
    id string, week date, rows bigint, opening struct<earliness: bigint, ingestion_timestamp: timestamp, close: double>
    """,
    partition_by=ID_BUCKET,
    key=("id", "week"),
)


def refresh_metrics(
    warehouse: Warehouse, load_df: DataFrame, load_name: str
) -> DataFrame:
    """Apply a load of raw candles to ``candle_metrics`` and return the updated table.

    Loads are idempotent and order-independent: the result matches a full rebuild from all loads. An interrupted load
    must be retried before the next one is applied.
    """
    table = KeyedTable(warehouse, CANDLE_METRICS)
    summary_table = KeyedTable(warehouse, WEEK_SUMMARIES)
    table.recover()
    summary_table.recover()
    if summary_table.is_empty():
        week_summaries = _build_initial_metrics(table, load_df, load_name)
    else:
        week_summaries = _upsert_affected_metrics(
            table, summary_table, load_df, load_name
        )
    # Write the summaries last so that retrying an interrupted load recomputes the same weeks.
    summary_table.merge(week_summaries, _merge_week_summaries)
    drop_scratch_tables(week_summaries)
    return table.read()


def _build_initial_metrics(
    table: KeyedTable, load_df: DataFrame, load_name: str
) -> DataFrame:
    """Write the metrics for the initial load and return its weekly summaries."""
    with cached_in_place(
        *distribute_latest_candles(
            load_df.filter(F.col("id").isNotNull()), buckets=table.buckets
        )
    ) as candles:
        arrived = candles.withColumn("week", utc_week("timestamp"))
        metrics = with_volatility(with_price_index(arrived))
        table.replace_partitions(
            metrics.withColumn("first_load", F.lit(load_name)), in_place=True
        )
        return _summarise_weeks(arrived)


def _upsert_affected_metrics(
    table: KeyedTable, summary_table: KeyedTable, load_df: DataFrame, load_name: str
) -> DataFrame:
    """Upsert the metrics affected by an incremental load and return its weekly summaries."""
    arrived = stash(latest_candles(load_df).withColumn("week", utc_week("timestamp")))
    week_summaries = _summarise_weeks(arrived)
    scope = materialize(
        _find_weeks_to_recompute(
            summary_table.read_pairs(week_summaries), week_summaries
        )
    )
    table.upsert(
        affected_metrics(
            table.read(table.partitions_of(scope)), arrived, scope, load_name
        )
    )
    drop_scratch_tables(arrived)
    return week_summaries


def _summarise_weeks(arrived: DataFrame) -> DataFrame:
    return stash(
        arrived.groupBy("id", "week").agg(
            F.count("*").alias("rows"), first_candle().alias("opening")
        )
    )


def affected_metrics(
    stored: DataFrame, arrived: DataFrame, scope: DataFrame, load_name: str
) -> DataFrame:
    """Recompute rows with a new close in their window frame, and all rows of pairs whose base price changed."""
    stored = stored.select(
        *CANDLE_KEY, *DELIVERY_ORDER, "week", "first_load", F.lit(True).alias("stored")
    )
    versions = stored.unionByName(
        arrived.withColumn("stored", F.lit(False)), allowMissingColumns=True
    )
    versions = versions.join(broadcast_if_small(scope, scope.count()), ["id", "week"])
    # Each candle has at most two versions here. Partitioning by block co-locates them for deduplication, and the
    # window functions need the same partitioning.
    candles = deduplicate_by_key(
        repartition_by_block(with_sized_block(versions, versions)),
        ["id", BLOCK, "timestamp", "week"],
        [*DELIVERY_ORDER, "stored", "base", "base_moved"],
        first_load=F.coalesce(F.max("first_load"), F.lit(load_name)),
    )
    return (
        with_volatility(
            candles.withColumn("changed", ~F.col("stored")), changed="changed"
        )
        .filter(F.col("affected") | F.col("base_moved"))
        .withColumn("price_index", rebase_price("close", "base"))
    )


def _merge_week_summaries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and incoming summaries by pair and week, adding a ``touched`` flag and the ``stored_opening``."""
    existing = stored.withColumn("stored_opening", F.col("opening"))
    incoming = arrived.withColumn("touched", F.lit(True))
    combined = existing.withColumn("touched", F.lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    agg_cols = ("rows", "opening", "stored_opening", "touched")
    return combined.groupBy("id", "week").agg(
        *(F.max(name).alias(name) for name in agg_cols)
    )


def _find_weeks_to_recompute(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return each pair's weeks that a load may affect or must read, with the ``base`` price and whether it changed."""
    week_summaries = _merge_week_summaries(stored, arrived)
    base, stored_base = (
        F.max(name).over(Window.partitionBy("id"))["close"]
        for name in ("opening", "stored_opening")
    )
    weeks_with_base = week_summaries.withColumns(
        {"base": base, "base_moved": ~base.eqNullSafe(stored_base)}
    )
    return (
        mark_periods_to_read(weeks_with_base, "week", VOLATILITY_WINDOW)
        .filter(F.col("in_reach") | F.col("base_moved"))
        .select("id", "week", "base", "base_moved")
    )


def incremental_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    recent_days: int = 7,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build ``candle_metrics`` from older records, then refresh it with those ingested in the last ``recent_days``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history = read_history(spark, data_dir)
    cutoff = history.agg(
        shifted(F.max("ingestion_timestamp"), -recent_days * DAY)
    ).scalar()
    is_recent = F.coalesce(F.col("ingestion_timestamp") > cutoff, F.lit(False))
    refresh_metrics(warehouse, history.filter(~is_recent), "earlier")
    return refresh_metrics(warehouse, history.filter(is_recent), "recent").select(
        *CANDLE_KEY,
        "close",
        "price_index",
        f"volatility_{VOLATILITY_WINDOW}d",
        (F.col("first_load") == "recent").alias("is_new"),
    )
