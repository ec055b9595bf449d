"""Select the products to track in each run by highest traded value."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.defaults import QUOTE_CURRENCY, TOP_PRODUCTS
from tickweave.functions.numbers import traded_value
from tickweave.operators.ranking import with_global_row_numbers, top_per_group
from tickweave.producer.landed import (
    ProductResponses,
    deduplicate_listings,
    parse_listings,
    prices,
    parse_volumes,
)

CANDIDATE_MULTIPLIER = 10


@dataclass(frozen=True)
class SelectionSettings:
    """Product selection settings for a run.

    An empty ``quote_currency`` disables the currency filter. With ``rate_limited``, only the first ``10 * limit``
    listed candidates are considered, as when rate limits prevent the fetcher from requesting the rest.
    """

    limit: int = TOP_PRODUCTS
    quote_currency: str = QUOTE_CURRENCY
    rate_limited: bool = False


DEFAULT_SELECTION = SelectionSettings()


def candidates(
    responses: ProductResponses, selection: SelectionSettings, *columns: str
) -> DataFrame:
    """Return each run's candidates with their listing ``columns``, ``volume_30d``, ``price`` and ``notional``.

    Products with missing or invalid stats have a null volume and are ineligible. A price is not required.
    """
    listings = parse_listings(responses.listings).filter("readable")
    if selection.quote_currency:
        listings = listings.filter(F.col("quote_currency") == selection.quote_currency)
    if selection.rate_limited:
        max_candidates = CANDIDATE_MULTIPLIER * selection.limit
        listings = top_per_group(
            listings, ["run_time"], ["listing_id"], max_candidates, "position"
        )
    return (
        deduplicate_listings(listings, *columns)
        .join(parse_volumes(responses.stats), ["run_time", "id"], "left")
        .join(prices(responses.tickers), ["run_time", "id"], "left")
        .withColumn("notional", traded_value())
    )


def select_top_candidates(candidate_products: DataFrame, limit: int) -> DataFrame:
    """Return each run's top ``limit`` candidates by traded value, with ``rank``. Listing order breaks ties."""
    top = top_per_group(
        _filter_eligible(candidate_products),
        ["run_time"],
        [F.desc("notional"), "listing_id"],
        limit,
        "rank",
    )
    return top.withColumn("rank", F.col("rank").cast("bigint"))


def select_top_products(
    responses: ProductResponses, selection: SelectionSettings, *columns: str
) -> DataFrame:
    """Return the selected products for each run, including the given listing ``columns``."""
    return select_top_candidates(
        candidates(responses, selection, *columns), selection.limit
    )


def _filter_eligible(candidate_products: DataFrame) -> DataFrame:
    return candidate_products.filter(F.col("volume_30d").isNotNull())


def top_products_candidate_cap(
    spark: SparkSession, data_dir: str, *, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each run's most traded USD pairs, considering only the first ``10 * limit`` USD listings."""
    top = select_top_products(
        ProductResponses.read(spark, data_dir),
        SelectionSettings(limit, rate_limited=True),
        "position",
    )
    return top.select(
        "run_time", "id", F.col("position").cast("bigint"), "notional", "rank"
    )


def rank_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's eligible products by traded value, both overall and within each quote currency."""
    all_candidates = candidates(
        ProductResponses.read(spark, data_dir),
        SelectionSettings(quote_currency=""),
        "quote_currency",
    )
    ranked = with_global_row_numbers(
        _filter_eligible(all_candidates).drop("volume_30d", "price"),
        ["run_time", F.desc("notional"), "listing_id"],
        {"rank": ["run_time"], "quote_rank": ["run_time", "quote_currency"]},
    )
    return ranked.select(
        "run_time", "id", "quote_currency", "notional", "rank", "quote_rank"
    )
