"""Build the product catalogue from all landed listings, with typed fields and the exchange's listing order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.functions.times import utc_date
from tickweave.operators.ranking import with_global_row_numbers
from tickweave.producer.landed import LISTING_STRING_FIELDS, parse_listings
from tickweave.sources.files import new_scratch_path
from tickweave.sources.inputs import read_input
from tickweave.sources.topics import UNKNOWN_KEY
from tickweave.sources.warehouse import Warehouse

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_listing_files(listings: DataFrame, landing_dir: str) -> None:
    """Append listings to a landing directory as JSON Lines, partitioned by run date."""
    dated_listings = listings.withColumn("run_date", utc_date("run_time"))
    dated_listings.write.mode("append").partitionBy("run_date").options(
        **_JSON_OPTIONS
    ).json(landing_dir)


def read_listing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory, keeping payloads as strings so that a malformed payload cannot fail the read."""
    return (
        spark.read.schema(schemas.PRODUCT_LISTINGS)
        .options(**_JSON_OPTIONS)
        .json(landing_dir)
        .drop("run_date")
    )


def build_catalogue(listings: DataFrame) -> DataFrame:
    """Parse each listing into typed columns and add its position within the run and its message key."""
    key = F.when(F.col("has_id"), F.nullif("id", F.lit(""))).when(
        F.col("readable"), UNKNOWN_KEY
    )
    columns = ["readable", *LISTING_STRING_FIELDS, "quote_increment", "message_key"]
    parsed = (
        parse_listings(listings)
        .withColumn("message_key", key)
        .select("listing_id", "run_time", *columns)
    )
    numbered = with_global_row_numbers(
        parsed, ["run_time", "listing_id"], {"position": ["run_time"]}
    )
    return numbered.select("listing_id", "run_time", "position", *columns)


def load_landed_listings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage product listings as JSON files and load them into the ``product_catalogue`` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = new_scratch_path(spark)
    write_listing_files(read_input(spark, data_dir, "product_listings"), landing_dir)
    return warehouse.overwrite(
        "product_catalogue", build_catalogue(read_listing_files(spark, landing_dir))
    )
