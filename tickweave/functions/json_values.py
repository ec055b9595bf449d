"""JSON parsing and serialization for response bodies and messages.

A typed struct would lose distinctions that the cleaning rules depend on, so fields are parsed as strings or variants.
Variants distinguish a missing field from ``null``, and the string ``"5"`` from the number ``5``.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.numbers import parse_number

JSON_OBJECT_SCHEMA = "map<string, variant>"
JSON_ARRAY_SCHEMA = "array<variant>"

# Marks the end of the JSON envelope. The key is random so that input cannot forge it and close the envelope early.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def build_object_schema(
    variant_fields: Sequence[str], string_fields: Sequence[str] = ()
) -> str:
    """Build a struct schema for selected fields of a JSON object. Strings are cheaper to parse than variants."""
    fields = [
        *(f"`{name}`: variant" for name in variant_fields),
        *(f"`{name}`: string" for name in string_fields),
    ]
    return f"struct<{', '.join(fields)}>"


def with_parsed_json(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into a ``json`` column, which is null unless it is exactly one document matching ``schema``.

    Also enables ``spark.sql.variant.allowDuplicateKeys`` on the session, since JSON permits duplicate keys.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first document. Wrapping it in an envelope makes trailing text a syntax error.
    wrapped = F.concat(
        F.lit('{"documents":['), text, F.lit(f'],"{_SENTINEL_KEY}":true}}')
    )
    parsed = F.from_json(
        wrapped,
        f"documents array<{schema}>, {_SENTINEL_KEY} boolean, broken string",
        _READ_OPTIONS,
    )
    # Input that closes the envelope's array and opens another injects a key. Reparse only the few suspect rows to check.
    key_count = F.size(F.from_json(wrapped, "map<string, string>", _READ_OPTIONS))
    is_intact = F.when(
        text.contains("]") & text.rlike(r'\]\s*,\s*"'), key_count == 2
    ).otherwise(True)
    envelope = F.col("_frame")
    is_valid = (
        F.col("_intact")
        & envelope[_SENTINEL_KEY]
        & envelope["broken"].isNull()
        & (F.size(envelope["documents"]) == 1)
    )
    # The generator blocks predicate pushdown, so the text is parsed once however often ``json`` is referenced.
    return (
        df.select(
            "*",
            F.inline(
                F.array(F.struct(parsed.alias("_frame"), is_intact.alias("_intact")))
            ),
        )
        .withColumn("json", F.when(is_valid, F.get(envelope["documents"], 0)))
        .drop("_frame", "_intact")
    )


def with_parsed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` through a generator so that downstream filters on them do not repeat the parsing."""
    return df.withColumns(dict(columns)).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def as_text(value: Column) -> Column:
    """Cast any JSON value to text, with strings unquoted. Return null if the value is missing or ``null``."""
    return value.try_cast("string")


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", as_text(value))


def as_number(value: Column) -> Column:
    """Parse a JSON number or numeric string as a finite double."""
    return parse_number(as_text(value))


def is_blank(text: Column) -> Column:
    """Check whether a value's text is empty or null (a missing field or JSON ``null``)."""
    return F.coalesce(text, F.lit("")) == ""


def object_entries(fields: Column) -> Column:
    """Return the ``(key, value)`` entries of a parsed object, keeping the last entry for each duplicate key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - index,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated_entries
    )


def encode_json(value: Column) -> Column:
    """Serialize a struct or map to JSON, keeping nulls and writing UTC timestamps with microsecond precision."""
    return F.to_json(value, _WRITE_OPTIONS)
