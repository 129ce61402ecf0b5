"""Column expressions for watch settings, with defaults applied to null values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit

from tablegate.functions.times import add_seconds

DEFAULT_QUIET_SECONDS = 3600
DEFAULT_MIN_OBJECTS = 1
DEFAULT_DAYS_BACK = 7


def deadline() -> Column:
    """Return the latest timestamp at which the watch can still succeed."""
    return add_seconds(col("created_at"), col("timeout_s"))


def quiet_period_seconds() -> Column:
    """Return how long an upload must remain unchanged. Negative periods are clamped to zero."""
    return greatest(coalesce("period_s", lit(DEFAULT_QUIET_SECONDS)), lit(0))


def min_objects() -> Column:
    """Return the minimum number of objects in a complete upload."""
    return coalesce("min_objects", lit(DEFAULT_MIN_OBJECTS))


def allow_delete() -> Column:
    """Return whether objects may be deleted while an upload is in progress."""
    return coalesce("allow_delete", lit(True))


def days_back() -> Column:
    """Return the number of days to look back from the checked date to its baseline."""
    return coalesce("days_back", lit(DEFAULT_DAYS_BACK))


def ignore_zero() -> Column:
    """Return whether a comparison passes when either of its values is zero."""
    return coalesce("ignore_zero", lit(True))
