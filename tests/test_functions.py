"""Tests for parsing and date/time expressions. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import timestamp_at, collect_rows
from tickweave.functions.json_values import (
    JSON_OBJECT_SCHEMA,
    as_number,
    as_string,
    encode_json,
    object_entries,
    build_object_schema,
    with_parsed_json,
)
from tickweave.functions.numbers import parse_integer, parse_number
from tickweave.functions.statistics import beta, correlation, sample_stddev
from tickweave.functions.times import (
    HOUR,
    bucket_start,
    parse_instant,
    seconds_between,
    utc_date,
    utc_week,
)


def texts(spark, cases):
    return spark.createDataFrame([(text,) for text in cases], "text string")


def apply_to_cases(spark, function, cases):
    return dict(
        collect_rows(texts(spark, cases).withColumn("value", function(F.col("text"))))
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"12.5": 12.5, " -1.5e-3 ": -0.0015, ".5": 0.5, "7.": 7.0, "+2": 2.0}
    cases |= dict.fromkeys(
        [
            "",
            "NaN",
            "inf",
            "1e999",
            "1,204.50",
            "1_000",
            "1d",
            "0x1p3",
            "12.3.4",
            "1\n",
            None,
        ]
    )
    cases |= dict.fromkeys([" ", "-", ".", "e5", "1e", "1 2", "--1"])
    assert apply_to_cases(spark, parse_number, cases) == cases


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {" 42 ": 42, "-7": -7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "1.5", "1e3", "first"]
    )
    cases |= dict.fromkeys(["", "-", "1 2", "1-", "\t1"])
    assert apply_to_cases(spark, parse_integer, cases) == cases


def test_parse_instant_defaults_to_utc_without_offset(spark):
    cases = {
        "2024-01-01T03:00:00": timestamp_at(hours=3),
        "2024-01-01 03:00": timestamp_at(hours=3),
        "2024-01-01T03:00:00.000005Z": timestamp_at(hours=3, microseconds=5),
        "2024-01-01T03:00+02:00": timestamp_at(hours=1),
        "2024-01-01T03:00:00-0130": timestamp_at(hours=4.5),
        "20240101T030540Z": timestamp_at(hours=3, minutes=5, seconds=40),
        "20240101T0300+0100": timestamp_at(hours=2),
        "2024-01-01T03:05:40,5Z": timestamp_at(hours=3, minutes=5, seconds=40.5),
    }
    cases |= dict.fromkeys(
        [
            "2024-01-01",
            "2024-02-30T00:00:00",
            "2024-01-01T25:00:00",
            "yesterday",
            "now",
            "",
        ]
    )
    assert apply_to_cases(spark, parse_instant, cases) == cases


def test_date_arithmetic_floors_pre_epoch_timestamps(spark):
    timestamp = F.timestamp_micros(F.lit(-1))
    result_df = spark.range(1).select(
        utc_date(timestamp).alias("day"),
        utc_week(timestamp).alias("week"),
        bucket_start(timestamp, HOUR).alias("hour"),
        seconds_between(F.timestamp_micros(F.lit(0)), timestamp).alias("seconds"),
    )
    assert collect_rows(result_df) == [
        (
            date(1969, 12, 31),
            date(1969, 12, 29),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            -1,
        )
    ]


def test_json_parser_accepts_only_a_single_complete_object(spark):
    cases = dict.fromkeys(
        ["{}", ' {"id": "A"}\n', '{"id": NaN}', '{"other": [1, {"id": 2}]}'], True
    )
    cases |= dict.fromkeys([None, "", "null", "5", '"text"', '[{"id": "A"}]'], False)
    cases |= dict.fromkeys(
        ["{'id': 'A'}", '{"id": "A"', '{"id": "A"} x', "{},{}", "{}]}"], False
    )
    cases |= dict.fromkeys(
        ['{"id": "A"}],"x":[1', '{}],"documents":[{}', '{}],"complete":true}'], False
    )
    cases |= dict.fromkeys(['{"id": {"a": 1, "a": 2}}', '{"x": [1], "y": NaN}'], True)
    parsed_df = with_parsed_json(
        texts(spark, cases), F.col("text"), build_object_schema(["id"])
    )
    assert (
        dict(
            collect_rows(
                parsed_df.select("text", F.col("json").isNotNull().alias("read"))
            )
        )
        == cases
    )


def test_fields_keep_their_json_type(spark):
    cases = {
        '{"v": "5"}': (True, "5", 5.0),
        '{"v": 5}': (True, None, 5.0),
        '{"v": null}': (True, None, None),
        '{"v": true}': (True, None, None),
        '{"v": [5]}': (True, None, None),
        '{"V": 5}': (False, None, None),
        '{"v": 1, "v": "\\u00d8"}': (True, "Ø", None),
    }
    value = F.col("json.v")
    parsed_df = with_parsed_json(
        texts(spark, cases), F.col("text"), build_object_schema(["v"])
    )
    actual = parsed_df.select(
        "text", value.isNotNull(), as_string(value), as_number(value)
    ).collect()
    assert {text: tuple(rest) for text, *rest in actual} == cases


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = with_parsed_json(
        texts(spark, ['{"a": 1, "b": 2, "a": 3}']), F.col("text"), JSON_OBJECT_SCHEMA
    )
    assert (
        parsed_df.select(
            encode_json(F.map_from_entries(object_entries(F.col("json"))))
        ).first()[0]
        == '{"b":2,"a":3}'
    )


def test_constant_series_has_zero_stddev_and_null_beta_and_correlation(spark):
    series_df = spark.range(0, 999, numPartitions=7).select(
        F.lit(0.1).alias("flat"), F.sin("id").alias("moving")
    )
    stats_df = series_df.agg(
        sample_stddev("flat"),
        beta("flat", "moving"),
        beta("moving", "flat"),
        correlation("flat", "moving"),
        beta("moving", "moving"),
    )
    assert tuple(stats_df.first()) == (0.0, None, None, None, 1.0)
