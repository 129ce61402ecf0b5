"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

TimestampLike = datetime | str


def epoch_micros(moment: TimestampLike) -> int:
    """Convert a datetime or ISO-8601 string to microseconds since the Unix epoch. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: TimestampLike) -> Column:
    """Create a timestamp literal. Naive values are treated as UTC."""
    return timestamp_micros(lit(epoch_micros(moment)))


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def next_microsecond(timestamp: Column) -> Column:
    """Add one microsecond to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + 1)


def ceil_to_second(timestamp: Column) -> Column:
    """Round a timestamp up to a whole second."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, MICROS_PER_SECOND))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for invalid dates and any other format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def subtract_days(date: Column, days: Column | int) -> Column:
    """Subtract days from a date. The sign of ``days`` is ignored: -7 and 7 both go back a week."""
    epoch_days = unix_date(date) - F.abs(lit(days).cast("long"))
    return date_from_unix_date(epoch_days.try_cast("int"))
