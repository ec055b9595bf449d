"""Readers and parsers for the raw exchange API responses landed by a fetcher."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.json_values import (
    JSON_ARRAY_SCHEMA,
    as_number,
    as_string,
    build_object_schema,
    with_parsed_json,
)
from tickweave.functions.numbers import parse_number
from tickweave.operators.versions import deduplicate_by_key
from tickweave.sources.inputs import read_payloads

HTTP_OK = 200
LISTING_STRING_FIELDS = (
    "id",
    "base_currency",
    "quote_currency",
    "display_name",
    "status",
)

# Field order in a raw candle array.
CANDLE_FIELDS = ("time", "low", "high", "open", "close", "volume")

_EMPTY_OBJECT_PATTERN = r"\A\s*\{\s*\}\s*\z"


@dataclass(frozen=True)
class ProductResponses:
    """Raw listing, stats and ticker responses for the products in each run."""

    listings: DataFrame
    stats: DataFrame
    tickers: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, since: datetime | None = None
    ) -> "ProductResponses":
        """Read the three tables from ``data_dir``, optionally limited to runs from ``since`` onwards."""
        table_names = ("product_listings", "stats_responses", "ticker_responses")
        return cls(
            *(read_payloads(spark, data_dir, name, since) for name in table_names)
        )


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add typed listing fields and the flags ``readable`` (body was parsed) and ``has_id`` (id field is present)."""
    fields = F.col("json")
    return (
        with_parsed_json(
            listings,
            F.col("body"),
            build_object_schema(LISTING_STRING_FIELDS, ["quote_increment"]),
        )
        .withColumns(
            {"readable": fields.isNotNull(), "has_id": fields["id"].isNotNull()}
        )
        .withColumns({name: as_string(fields[name]) for name in LISTING_STRING_FIELDS})
        .withColumn("quote_increment", parse_number(fields["quote_increment"]))
        .drop("json")
    )


def deduplicate_listings(parsed_listings: DataFrame, *columns: str) -> DataFrame:
    """Return ``listing_id`` and ``columns`` from the first listing for each run and non-empty id."""
    return (
        parsed_listings.filter(F.col("id") != "")
        .groupBy("run_time", "id")
        .agg(F.min(F.struct("listing_id", *columns)).alias("first"))
        .select("run_time", "id", "first.*")
    )


def parse_volumes(stats: DataFrame) -> DataFrame:
    """Return ``volume_30d`` per run and product: zero if the stats omit it, null if they are invalid."""
    raw_volume = F.col("json.volume_30day")
    volume = F.when(raw_volume.isNotNull(), as_number(raw_volume)).when(
        F.col("json").isNotNull(), 0.0
    )
    return _parse_latest_response(stats, "volume_30day", volume, "volume_30d")


def prices(tickers: DataFrame) -> DataFrame:
    """Return ``price`` per run and product: zero if a non-empty ticker omits it, null if the ticker is invalid."""
    price = F.col("json.price")
    has_fields = F.col("json").isNotNull() & ~F.col("body").rlike(_EMPTY_OBJECT_PATTERN)
    return _parse_latest_response(
        tickers,
        "price",
        F.when(price.isNotNull(), as_number(price)).when(has_fields, 0.0),
        "price",
    )


def with_candle_entries(responses: DataFrame) -> DataFrame:
    """Add ``entries``: the candles as string arrays, or null if the request failed or the body is not a JSON array.

    Entries that are not arrays become null.
    """
    parsed = with_parsed_json(
        responses, successful_body(), "array<array<string>>"
    ).withColumnRenamed("json", "entries")
    # Fall back to the slower mixed-type parse only for the few bodies that are not arrays of arrays.
    reparsed = with_parsed_json(
        parsed, F.when(F.col("entries").isNull(), successful_body()), JSON_ARRAY_SCHEMA
    )
    fallback_entries = F.transform(
        "json", lambda entry: entry.try_cast("array<string>")
    )
    return reparsed.withColumn("entries", F.coalesce("entries", fallback_entries)).drop(
        "json"
    )


def get_candle_field(entry: Column, name: str) -> Column:
    """Return the named field of a candle entry as a string, or null if the entry is too short."""
    return F.get(entry, CANDLE_FIELDS.index(name))


def successful_body() -> Column:
    """Return the response body, or null if the request failed."""
    return F.when(F.col("http_status") == HTTP_OK, F.col("body"))


def _parse_latest_response(
    responses: DataFrame, field: str, value_expr: Column, output_column: str
) -> DataFrame:
    """Extract a value from the latest response per run and product, even if it failed and an earlier one succeeded."""
    parsed = with_parsed_json(
        responses, successful_body(), build_object_schema([field])
    ).select(
        "run_time",
        F.col("product_id").alias("id"),
        "response_id",
        value_expr.alias(output_column),
    )
    return deduplicate_by_key(
        parsed, ["run_time", "id"], ["response_id", output_column]
    ).drop("response_id")
