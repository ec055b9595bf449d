"""Cross rates: prices in a target currency for assets that are only quoted in other currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.defaults import QUOTE_CURRENCY
from tickweave.operators.joins import skew_join
from tickweave.producer.landed import deduplicate_listings, parse_listings, prices
from tickweave.sources.files import drop_scratch_tables, stash
from tickweave.sources.inputs import read_payloads


def quoted_products(listings: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return each run's products with a positive ``price``, as graph edges from ``currency`` to ``quote_currency``."""
    valid_listings = parse_listings(listings).filter(
        (F.col("base_currency") != "") & (F.col("quote_currency") != "")
    )
    return (
        deduplicate_listings(valid_listings, "base_currency", "quote_currency")
        .join(prices(tickers).filter(F.col("price") > 0), ["run_time", "id"])
        .select(
            "run_time",
            "id",
            F.col("base_currency").alias("currency"),
            "quote_currency",
            "price",
        )
    )


def compute_cross_rates(products: DataFrame, target: str = QUOTE_CURRENCY) -> DataFrame:
    """Compute each currency's ``rate`` in ``target`` along its shortest path, breaking ties by the smaller product id.

    Each product starts as a one-hop path. In each iteration, a path ending at a currency with exactly one outgoing
    path is extended by that path (pointer jumping), so a linear chain takes a logarithmic number of iterations. Paths
    that cannot be optimal are pruned, and a currency is ``settled`` once its only remaining path reaches the target.
    """
    edges = products.filter(F.col("currency") != target).withColumn("hops", F.lit(1))
    paths = stash(
        _select_best_routes(
            edges.withColumnsRenamed({"id": "via_id", "price": "rate"}), target
        )
    )
    # min_distance is a lower bound on the number of hops from any unsettled currency to the target.
    min_distance, settled_count = 1, None
    while True:
        min_hops_expr = F.min(
            F.when(
                ~F.col("settled") & (F.col("quote_currency") == target), F.col("hops")
            )
        )
        previous_count, (settled_count, min_unsettled_hops) = (
            settled_count,
            paths.agg(F.count_if("settled"), min_hops_expr).first(),
        )
        if settled_count == previous_count:
            if min_unsettled_hops is None:
                return paths.filter("settled").select(
                    "run_time", "currency", "hops", "via_id", "rate"
                )
            min_distance = min_unsettled_hops
        previous_paths = paths
        paths = stash(
            _select_best_routes(_extend_routes(paths, target, min_distance), target)
        )
        drop_scratch_tables(previous_paths)
        min_distance += 1


def _extend_routes(paths: DataFrame, target: str, min_distance: int) -> DataFrame:
    """Extend paths that have a single continuation, and prune those that cannot beat a path already at the target."""
    continuations = paths.filter("is_only").select(
        F.struct("run_time", F.col("currency").alias("quote_currency")).alias("end"),
        F.struct("*").alias("next"),
    )
    keyed_paths = paths.withColumn("end", F.struct("run_time", "quote_currency"))
    extended_columns = {
        "quote_currency": F.coalesce("next.quote_currency", "quote_currency"),
        # Only a cyclic path can overflow the hop count.
        "hops": F.try_add("hops", F.coalesce("next.hops", F.lit(0))),
        "rate": F.col("rate") * F.coalesce("next.rate", F.lit(1.0)),
    }
    reached_target = F.col("quote_currency") == target
    hops = F.col("hops").cast("long")
    # A path that still misses the target previously ended at an unsettled currency, so min_distance applies from
    # there. Its new endpoint may be settled, and as little as one hop from the target.
    min_hops = F.when(reached_target, hops).otherwise(
        F.greatest("by_horizon", hops + 1)
    )
    lower_bound = F.struct(min_hops.alias("hops"), "via_id")
    upper_bound = F.min(F.when(reached_target, lower_bound)).over(
        Window.partitionBy("run_time", "currency")
    )
    return (
        skew_join(keyed_paths, continuations, "end", "via_id", "left")
        .withColumn("by_horizon", hops + min_distance)
        .withColumns(extended_columns)
        .filter(F.col("hops").isNotNull())
        .withColumn("can_win", F.coalesce(lower_bound <= upper_bound, F.lit(True)))
        .filter("can_win")
    )


def _select_best_routes(paths: DataFrame, target: str) -> DataFrame:
    """Keep the shortest path per source and destination. ``is_only`` flags a currency's sole outgoing path."""
    return (
        paths.filter(F.col("currency") != F.col("quote_currency"))
        .groupBy("run_time", "currency", "quote_currency")
        .agg(F.min(F.struct("hops", "via_id", "rate")).alias("best"))
        .select("run_time", "currency", "quote_currency", "best.*")
        .withColumn(
            "is_only",
            F.count("*").over(Window.partitionBy("run_time", "currency")) == 1,
        )
        .withColumn("settled", F.col("is_only") & (F.col("quote_currency") == target))
    )


def usd_prices_via_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD price of every listed asset in each run, converting through intermediate currencies as needed."""
    listings, tickers = (
        read_payloads(spark, data_dir, name)
        for name in ("product_listings", "ticker_responses")
    )
    return compute_cross_rates(
        quoted_products(listings, tickers), "USD"
    ).withColumnRenamed("rate", "usd_price")
