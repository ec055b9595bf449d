"""Market breadth and bid-ask spread reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.json_values import (
    build_object_schema,
    with_parsed_json,
    with_parsed_columns,
)
from tickweave.functions.numbers import parse_number
from tickweave.prices.daily import daily_closes, with_daily_return
from tickweave.producer.landed import successful_body
from tickweave.sources.inputs import read_history, read_payloads

BASIS_POINTS = 10_000
QUOTE_SIDES = ("bid", "ask")


def market_breadth(
    spark: SparkSession, data_dir: str, *, lookback: int = 30
) -> DataFrame:
    """Count daily advancers, decliners, and new closing highs and lows relative to the previous ``lookback`` days.

    A few large pairs can drive an index up; these counts show whether the rest of the market followed. Pairs with less
    than ``lookback`` days of history are excluded from new highs and lows.
    """
    pair_window = Window.partitionBy("id").orderBy(F.unix_date("day"))
    lookback_window = pair_window.rangeBetween(-lookback, -1)
    has_full_lookback = F.datediff("day", F.min("day").over(pair_window)) >= lookback
    breadth_flags = {
        "advancers": F.col("daily_return") > 0,
        "decliners": F.col("daily_return") < 0,
        "new_highs": has_full_lookback
        & (F.col("close") > F.max("close").over(lookback_window)),
        "new_lows": has_full_lookback
        & (F.col("close") < F.min("close").over(lookback_window)),
    }
    return (
        with_daily_return(daily_closes(read_history(spark, data_dir)))
        .withColumns(breadth_flags)
        .groupBy("day")
        .agg(
            F.count("*").alias("pairs"),
            *(F.count_if(name).alias(name) for name in breadth_flags),
        )
    )


def ticker_spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's bid-ask spread across all landed tickers, in basis points of the mid price.

    Notional alone does not indicate trading cost. Crossed quotes (bid above ask) are counted but excluded from the
    spread statistics.
    """
    responses = read_payloads(spark, data_dir, "ticker_responses")
    tickers = with_parsed_json(
        responses, successful_body(), build_object_schema([], QUOTE_SIDES)
    )
    bid, ask = map(F.col, QUOTE_SIDES)
    spread_bps = F.when(bid <= ask, BASIS_POINTS * 2 * (ask - bid) / (ask + bid))
    return (
        with_parsed_columns(
            tickers, {side: parse_number(F.col("json")[side]) for side in QUOTE_SIDES}
        )
        .filter((bid > 0) & (ask > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(bid > ask).alias("crossed_quotes"),
            F.avg(spread_bps).alias("mean_spread_bps"),
            F.max(spread_bps).alias("max_spread_bps"),
        )
    )
