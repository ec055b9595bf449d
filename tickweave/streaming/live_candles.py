"""Live tables derived from candles that arrive out of order and can be revised at any time.

A revision must be able to replace an earlier close of any age, so no watermark could bound Spark's state. Candles are
persisted in a table instead. Each batch is appended to that table, and the derived rows for the affected days are
recomputed from it. The affected days depend only on the batch's keys, so reprocessing a batch is idempotent.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.defaults import BENCHMARK, VOLATILITY_WINDOW
from tickweave.functions.numbers import is_valid_price, relative_change
from tickweave.functions.statistics import beta
from tickweave.functions.times import HOUR, shifted, utc_date
from tickweave.metrics.volatility import (
    VOLATILITY_COLUMNS,
    windowed_column_names,
    with_volatility,
)
from tickweave.operators.blocks import with_sized_block
from tickweave.operators.series import mark_periods_to_read
from tickweave.operators.versions import deduplicate_by_key
from tickweave.prices.candles import CANDLE_KEY
from tickweave.session import cached, materialize
from tickweave.sources.tables import (
    BUSY_WRITERS,
    ID_BUCKET,
    ChangelogTable,
    Load,
    TableSpec,
)
from tickweave.sources.warehouse import Warehouse
from tickweave.streaming.feeds import HISTORICAL, MESSAGE_ORDER, filter_valid_messages
from tickweave.streaming.runner import StreamJob

# An hourly move triggers an alert when close / prev_close falls outside these bounds.
NO_ALERT_RATIO_BOUNDS = (0.97, 1.03)

DAY_KEY = ("id", "day")

_CANDLES_SCHEMA = """
    id string, timestamp timestamp, msg_time timestamp, msg_partition int, msg_offset bigint, close double, day date
"""


def _monthly_table_spec(name: str, columns_ddl: str, key: tuple[str, ...]) -> TableSpec:
    """Build a spec partitioned by month. A backfill spans a year, so daily partitions would mean hundreds of files."""
    writers = BUSY_WRITERS if key == CANDLE_KEY else 1
    return TableSpec(
        name,
        f"{columns_ddl}, month date",
        f"month, {ID_BUCKET}",
        key=key,
        writers=writers,
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "month"))


def _keep_latest_versions(versions: DataFrame, **aggregations: Column) -> DataFrame:
    return deduplicate_by_key(
        versions, [*CANDLE_KEY, "day"], [*MESSAGE_ORDER, "close"], **aggregations
    )


def _replicate_last_hour_to_next_day(candles: DataFrame) -> DataFrame:
    """Copy each day's last hour of candles to the next ``day``, which needs them for its first hourly moves."""
    days = F.array_distinct(F.array("day", utc_date(shifted("timestamp", HOUR))))
    return candles.withColumn("day", F.explode(days))


def _compute_hourly_moves(versions: DataFrame) -> DataFrame:
    """Deduplicate candles and add ``prev_close`` from exactly one hour earlier, dropping candles without one."""
    epoch_seconds = F.unix_seconds("timestamp")
    # Only candles at the same second of the hour can match, so a window partition has at most 25 rows at any density.
    prev_hour_window = (
        Window.partitionBy(*DAY_KEY, epoch_seconds % HOUR)
        .orderBy(epoch_seconds)
        .rangeBetween(-HOUR, -HOUR)
    )
    moves = _keep_latest_versions(versions).withColumn(
        "prev_close", F.max("close").over(prev_hour_window)
    )
    return moves.filter(F.col("prev_close").isNotNull())


class LiveCandleTable(StreamJob):
    """Incrementally maintains the table ``spec`` from each candle's latest version with a valid price."""

    feed = HISTORICAL
    spec: TableSpec

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.candles = ChangelogTable(
            warehouse,
            _monthly_table_spec(f"{self.name}_candles", _CANDLES_SCHEMA, CANDLE_KEY),
            MESSAGE_ORDER,
        )
        self.table = ChangelogTable(warehouse, self.spec)

    @abstractmethod
    def affected_rows(self, incoming: DataFrame) -> DataFrame:
        """Recompute the rows affected by the ``incoming`` candles from :attr:`candles`, including a ``day`` column."""

    def store(self, batch: DataFrame, load: Load) -> None:
        valid_candles = filter_valid_messages(self.decode(batch)).filter(
            is_valid_price(F.col("close"))
        )
        with cached(
            _keep_latest_versions(
                valid_candles.withColumn("day", utc_date("timestamp"))
            )
        ) as incoming:
            self.candles.upsert(_with_month(incoming))
            self.table.upsert(_with_month(self.affected_rows(incoming)))

    def result(self) -> DataFrame:
        return self.table.read().drop("month")

    def partitions_near(self, df: DataFrame) -> list[str]:
        """Return the candle partitions covering each pair and day in ``df``, plus the previous day."""
        days = df.withColumn("day", F.explode(F.array("day", F.date_sub("day", 1))))
        return self.candles.partitions_of(_with_month(days))

    def versions_near(self, df: DataFrame) -> DataFrame:
        """Read the versions in :meth:`partitions_near`, filtering on id and day ranges so the scan can skip pages."""
        bounds = df.agg(
            F.min("id"), F.max("id"), F.date_sub(F.min("day"), 1), F.max("day")
        ).first()
        in_bounds = F.col("id").between(*bounds[:2]) & F.col("day").between(*bounds[2:])
        return self.candles.stored(self.partitions_near(df)).filter(in_bounds)


class LiveDailyBars(LiveCandleTable):
    """First, last, lowest, highest and mean close per pair and day."""

    name = "live_daily_bars"
    spec = _monthly_table_spec(
        name,
        """
        id string, day date, first_close double, last_close double, low_close double, high_close double,
        mean_close double, candles bigint
        """,
        DAY_KEY,
    )

    def affected_rows(self, incoming: DataFrame) -> DataFrame:
        affected_keys = incoming.select(*DAY_KEY).distinct()
        candles = _keep_latest_versions(
            self.versions_near(incoming).join(affected_keys, list(DAY_KEY), "left_semi")
        )
        return candles.groupBy(*DAY_KEY).agg(
            F.min_by("close", "timestamp").alias("first_close"),
            F.max_by("close", "timestamp").alias("last_close"),
            F.min("close").alias("low_close"),
            F.max("close").alias("high_close"),
            F.avg("close").alias("mean_close"),
            F.count("*").alias("candles"),
        )


class LiveVolatility(LiveCandleTable):
    """Rolling volatility for each candle.

    Consecutive candles may be separated by a gap of any length. A small table stores a lower bound on the candle count
    per pair and day. It identifies the days that the rolling window needs, so all other days can be skipped.
    """

    name = "live_volatility"
    figures = ", ".join(
        f"{column} double"
        for column in windowed_column_names(VOLATILITY_COLUMNS, VOLATILITY_WINDOW)
    )
    spec = _monthly_table_spec(
        name, f"id string, timestamp timestamp, close double, {figures}", CANDLE_KEY
    )
    sizes_spec = TableSpec(
        f"{name}_days", "id string, day date, rows bigint", ID_BUCKET, key=DAY_KEY
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sizes = ChangelogTable(warehouse, self.sizes_spec, order=["rows"])

    def affected_rows(self, incoming: DataFrame) -> DataFrame:
        time_range = F.struct(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        )
        batch_stats = incoming.groupBy(*DAY_KEY).agg(
            F.count("*").alias("rows"), time_range.alias("arrived")
        )
        self.sizes.upsert(batch_stats)
        daily_stats = (
            self.sizes.read_pairs(batch_stats)
            .unionByName(batch_stats, allowMissingColumns=True)
            .groupBy(*DAY_KEY)
            .agg(F.max("rows").alias("rows"), F.max("arrived").alias("arrived"))
            .withColumn("touched", F.col("arrived").isNotNull())
        )
        days_to_read = materialize(
            mark_periods_to_read(daily_stats, "day", VOLATILITY_WINDOW).filter(
                "in_reach"
            )
        )
        versions = self.versions_near(days_to_read).join(days_to_read, list(DAY_KEY))
        in_changed_range = F.col("timestamp").between(
            F.col("arrived.first"), F.col("arrived.last")
        )
        candles = with_sized_block(
            _keep_latest_versions(versions, changed=F.bool_or(in_changed_range)),
            versions,
        )
        return with_volatility(candles, changed="changed").filter("affected")


class LivePriceAlerts(LiveCandleTable):
    """Alerts on large hourly price moves. An alert invalidated by a revision is soft-deleted as ``withdrawn``."""

    name = "live_price_alerts"
    spec = _monthly_table_spec(
        name,
        """
        id string, timestamp timestamp, close double, prev_close double, move_pct double, direction string,
        withdrawn boolean
        """,
        CANDLE_KEY,
    )

    def affected_rows(self, incoming: DataFrame) -> DataFrame:
        affected_keys = (
            _replicate_last_hour_to_next_day(incoming).select(*DAY_KEY).distinct()
        )
        moves = _compute_hourly_moves(
            _replicate_last_hour_to_next_day(self.versions_near(affected_keys)).join(
                affected_keys, list(DAY_KEY), "left_semi"
            )
        )
        closes = F.struct("close", "prev_close")
        ratio = F.col("close") / F.col("prev_close")
        existing_alerts = self.table.read(
            self.table.partitions_of(_with_month(affected_keys))
        )
        active_alerts = existing_alerts.filter(~F.col("withdrawn")).select(
            *CANDLE_KEY, closes.alias("standing")
        )
        alert_columns = {
            "move_pct": 100 * relative_change(F.col("close"), F.col("prev_close")),
            "direction": F.when(ratio < NO_ALERT_RATIO_BOUNDS[0], "down").when(
                ratio > NO_ALERT_RATIO_BOUNDS[1], "up"
            ),
            "withdrawn": ratio.between(*NO_ALERT_RATIO_BOUNDS),
        }
        is_new_or_changed = F.coalesce(F.col("standing") != closes, ~F.col("withdrawn"))
        return (
            moves.withColumns(alert_columns)
            .join(active_alerts, list(CANDLE_KEY), "left")
            .filter(is_new_or_changed)
        )

    def result(self) -> DataFrame:
        return super().result().filter(~F.col("withdrawn")).drop("withdrawn")


class LiveBeta(LiveCandleTable):
    """Daily beta per pair, computed from hourly returns. A benchmark candle affects all pairs on that day."""

    name = "live_beta"
    spec = _monthly_table_spec(
        name, "id string, day date, matches bigint, beta double", DAY_KEY
    )

    def __init__(self, warehouse: Warehouse, benchmark: str = BENCHMARK):
        super().__init__(warehouse)
        self.benchmark = benchmark
        self.is_benchmark = F.col("id") == benchmark

    def affected_rows(self, incoming: DataFrame) -> DataFrame:
        moves = _compute_hourly_moves(self._versions_to_match(incoming))
        returns = moves.withColumn("own", F.col("close") / F.col("prev_close") - 1)
        benchmark_returns = returns.filter(self.is_benchmark).select(
            "timestamp", F.col("own").alias("market")
        )
        return (
            returns.join(benchmark_returns, "timestamp")
            .groupBy(*DAY_KEY)
            .agg(F.count("*").alias("matches"), beta("own", "market").alias("beta"))
        )

    def _versions_to_match(self, incoming: DataFrame) -> DataFrame:
        """Read each affected day's versions for the batch's pairs and the benchmark, or for all pairs if it changed."""
        replicated = _replicate_last_hour_to_next_day(incoming)
        affected_keys = replicated.select(
            *DAY_KEY, F.lit(True).alias("touched")
        ).distinct()
        affected_days = replicated.groupBy("day").agg(
            F.bool_or(self.is_benchmark).alias("benchmark_touched")
        )
        keys_with_benchmark = affected_keys.withColumn(
            "id", F.explode(F.array("id", F.lit(self.benchmark)))
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(self.candles.buckets - 1)))
        benchmark_day_buckets = affected_days.filter("benchmark_touched").withColumn(
            ID_BUCKET, all_buckets
        )
        partitions = {
            *self.partitions_near(keys_with_benchmark),
            *self.partitions_near(benchmark_day_buckets),
        }
        return (
            _replicate_last_hour_to_next_day(self.candles.stored(partitions))
            .join(F.broadcast(affected_days), "day")
            .join(affected_keys, list(DAY_KEY), "left")
            .filter(F.col("touched") | F.col("benchmark_touched") | self.is_benchmark)
        )


def stream_daily_bars(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate each pair's closes into daily bars, excluding superseded closes."""
    return LiveDailyBars(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)


def stream_volatility(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rolling volatility kept live, with the rows after a late or revised candle corrected."""
    return LiveVolatility(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)


def stream_price_move_alerts(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the active alerts for closes that moved by more than three percent in one hour."""
    return LivePriceAlerts(warehouse or Warehouse.scratch(spark)).drain_input(data_dir)


def stream_beta(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally compute each pair's daily beta, whether its own candles or the benchmark's arrive first."""
    return LiveBeta(warehouse or Warehouse.scratch(spark), benchmark).drain_input(
        data_dir
    )
