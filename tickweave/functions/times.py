"""UTC date and time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweave.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Ten-digit epoch seconds reach the year 2286; larger values indicate a finer unit, such as milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999

_ISO_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def time_bucket_index(time: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the ``seconds``-wide bucket containing a timestamp."""
    return floor_divide(F.unix_micros(time), seconds * MICROS_PER_SECOND)


def bucket_start(time: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned, ``seconds``-wide bucket containing a timestamp."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def shifted(time: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def utc_week(time: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")


def candle_time(epoch_seconds: Column) -> Column:
    """Convert a candle's epoch seconds to a timestamp, or null if the value is negative or too large to be seconds."""
    return F.timestamp_seconds(
        F.when(epoch_seconds.between(0, MAX_EPOCH_SECONDS), epoch_seconds)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    normalised = F.regexp_replace(
        text, r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5"
    )
    normalised = F.regexp_replace(normalised, r"(T\d\d:\d\d)(\d\d)", "$1:$2")
    return F.coalesce(
        _parse_iso_extended(text),
        _parse_iso_extended(F.translate(normalised, ",", ".")),
    )


def _parse_iso_extended(text: Column) -> Column:
    """Parse the ISO 8601 extended format, with dashes, colons and a decimal point."""

    def matches(*patterns: str) -> Column:
        return text.rlike(rf"\A{''.join(patterns)}\z")

    return (
        F.when(matches(_ISO_MINUTE, _ISO_SECONDS), F.concat(text, F.lit("Z")))
        .when(matches(_ISO_MINUTE, _ISO_SECONDS, _ISO_ZONE), text)
        .when(matches(_ISO_MINUTE), F.concat(text, F.lit(":00Z")))
        .when(
            matches(_ISO_MINUTE, _ISO_ZONE),
            F.regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
        .try_cast("timestamp")
    )
