"""Daily OHLCV bars built from the raw landed candles, since the topic and the warehouse keep only the close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.numbers import parse_integer, parse_number
from tickweave.functions.times import candle_time, utc_date
from tickweave.operators.versions import deduplicate_by_key
from tickweave.producer.landed import (
    CANDLE_FIELDS,
    get_candle_field,
    with_candle_entries,
)
from tickweave.session import materialize
from tickweave.sources.inputs import read_payloads
from tickweave.sources.warehouse import Warehouse

OHLCV_COLUMNS = CANDLE_FIELDS[1:]


def validate_candle_entries(responses: DataFrame) -> DataFrame:
    """Parse each landed candle entry into a typed row. Invalid rows include a ``reason`` and the raw ``entry``."""
    entry = F.col("entry")
    low = F.col("low")
    high = F.col("high")
    reason = (
        F.when(entry.isNull() | (F.size(entry) != len(CANDLE_FIELDS)), "wrong_shape")
        .when(F.col("time").isNull(), "bad_time")
        .when(
            F.greatest(*(F.col(name).isNull() for name in OHLCV_COLUMNS)),
            "unreadable_number",
        )
        .when(low <= 0, "nonpositive_low")
        .when(
            ~(F.col("open").between(low, high) & F.col("close").between(low, high)),
            "outside_range",
        )
        .when(F.col("volume") < 0, "negative_volume")
    )
    return (
        with_candle_entries(responses)
        .select(
            "response_id",
            "product_id",
            "granularity",
            F.posexplode_outer("entries").alias("position", "entry"),
        )
        .filter(F.col("position").isNotNull())
        .withColumn("time", candle_time(parse_integer(get_candle_field(entry, "time"))))
        .withColumns(
            {
                name: parse_number(get_candle_field(entry, name))
                for name in OHLCV_COLUMNS
            }
        )
        .withColumn("reason", reason)
        .withColumn("entry", F.when(F.col("reason").isNotNull(), entry))
    )


def aggregate_daily_bars(valid_entries: DataFrame) -> DataFrame:
    """Aggregate valid entries into daily bars. For duplicate candles, keep the first entry of the latest response."""
    candles = deduplicate_by_key(
        valid_entries.withColumn("earliness", -F.col("position")),
        ["product_id", "granularity", "time"],
        ["response_id", "earliness", *OHLCV_COLUMNS],
    )
    return candles.groupBy(
        "product_id", "granularity", utc_date("time").alias("day")
    ).agg(
        F.min_by("open", "time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("close") * F.col("volume")), F.sum("volume")).alias(
            "vwap"
        ),
        F.count("*").alias("candles"),
    )


def daily_bars_from_responses(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return validated daily OHLCV bars and write rejected entries to ``unsound_candle_entries``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    entries = materialize(
        validate_candle_entries(read_payloads(spark, data_dir, "candle_responses"))
    )
    invalid_entries = entries.filter(F.col("reason").isNotNull())
    warehouse.overwrite(
        "unsound_candle_entries",
        invalid_entries.select("response_id", "position", "reason", "entry"),
    )
    return aggregate_daily_bars(entries.filter(F.col("reason").isNull()))
