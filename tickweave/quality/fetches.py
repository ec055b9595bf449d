"""Outcomes of exchange API requests. The producer skips failed requests, so failures are only reported here."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.json_values import with_parsed_json
from tickweave.producer.landed import HTTP_OK, successful_body
from tickweave.sources.inputs import read_payloads

HTTP_TOO_MANY_REQUESTS = 429
OUTCOMES = ("timeouts", "rate_limited", "http_errors", "bad_bodies", "succeeded")

# Maps each endpoint to its landing table and expected response body schema.
ENDPOINTS = {
    "stats": ("stats_responses", "map<string, string>"),
    "ticker": ("ticker_responses", "map<string, string>"),
    "candles": ("candle_responses", "array<string>"),
}


def classify_responses(
    responses: DataFrame, endpoint: str, body_schema: str
) -> DataFrame:
    """Classify each response as exactly one of the :data:`OUTCOMES`."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timeouts")
        .when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(status != HTTP_OK, "http_errors")
        .when(F.col("json").isNull(), "bad_bodies")
        .otherwise("succeeded")
    )
    parsed = with_parsed_json(responses, successful_body(), body_schema)
    return parsed.select(
        "run_time",
        F.lit(endpoint).alias("endpoint"),
        "product_id",
        outcome.alias("outcome"),
    )


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by outcome and products with no successful response, per run and endpoint."""
    classified_responses = (
        classify_responses(read_payloads(spark, data_dir, table), endpoint, body_schema)
        for endpoint, (table, body_schema) in ENDPOINTS.items()
    )
    return (
        reduce(DataFrame.unionByName, classified_responses)
        .groupBy("run_time", "endpoint", "product_id")
        .agg(
            F.count("*").alias("calls"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
        .groupBy("run_time", "endpoint")
        .agg(
            *(F.sum(name).alias(name) for name in ("calls", *OUTCOMES)),
            F.count_if(F.col("succeeded") == 0).alias("products_never_served"),
        )
    )
