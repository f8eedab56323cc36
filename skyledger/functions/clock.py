"""Helpers for timezone-naive timestamps.

Every timestamp in the library is a TIMESTAMP_NTZ. Spark's `date_trunc`, `date_format` and `timestampdiff` would convert
it using the session time zone, so these helpers use calendar and interval arithmetic instead. Hourly series are keyed
by *hour number* (hours since the Unix epoch), so offsets become integer additions and time windows numeric ranges.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.numbers import in_range_or_null

# Local time in the archive is Japan Standard Time.
LOCAL_OFFSET_SECONDS = 32400

_LOCAL_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
)
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(amount: int, unit: str) -> Column:
    """Build an interval literal, such as `interval(3, "hour")`."""
    return F.expr(f"INTERVAL {amount:d} {unit}")


def plus_seconds(time: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp, returning null on overflow."""
    return F.try_add(time, F.try_multiply(interval(1, "second"), seconds))


def from_epoch_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a UTC timestamp. Values outside years 1 to 9999 (e.g. milliseconds) become null."""
    return plus_seconds(
        epoch(), in_range_or_null(seconds, -62_135_596_800, 253_402_300_799)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return epoch() + interval(1, "microsecond") * F.unix_micros(instant)


def to_local_time(
    utc_time: ColumnOrName, offset_seconds: int = LOCAL_OFFSET_SECONDS
) -> Column:
    """Convert a UTC timestamp to local time using a fixed offset."""
    return plus_seconds(utc_time, F.lit(offset_seconds))


def day_of(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def explode_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    return F.explode(F.sequence(day_of(start), day_of(end)))


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def hour_number(time: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(day_of(time)).cast("long") * 24 + F.hour(time)


def hour_start(hour_no: ColumnOrName) -> Column:
    """Return the start timestamp for an hour number."""
    return epoch() + interval(1, "hour") * as_column(hour_no)


def day_of_hour(hour_no: ColumnOrName) -> Column:
    """Return the date for an hour number."""
    return F.date_from_unix_date(F.floor(as_column(hour_no) / 24).cast("int"))


def hour_of_day(hour_no: ColumnOrName) -> Column:
    """Return the hour of the day (0 to 23) for an hour number."""
    return F.pmod(hour_no, F.lit(24)).cast("int")


def format_local(time: ColumnOrName) -> Column:
    """Wire text of a local time: `2024-01-01 00:00:00`."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def format_utc(time: ColumnOrName) -> Column:
    """Serialize a UTC timestamp in the wire format: `2023-12-31 15:00:00+00:00`."""
    return F.concat(format_local(time), F.lit("+00:00"))


def parse_local(name: str) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring any offset. Return null if malformed."""
    return F.expr(
        rf"IF({name} RLIKE r'{_LOCAL_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}?\z', try_cast({name} AS TIMESTAMP_NTZ), NULL)"
    )


def parse_utc(name: str) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, assuming UTC if it has no offset. Return null if malformed."""
    text = F.col(name)
    # Fast path: the usual wire format needs no time zone lookup, which costs more than the rest of the parsing.
    naive_timestamp = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return (
        F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+00:00\z"), naive_timestamp)
        .when(
            text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}\z"),
            to_utc_ntz(text.try_cast("timestamp_ltz")),
        )
        .otherwise(parse_local(name))
    )
