"""Status values shared by all checks and watches."""

from pyspark.sql import Column
from pyspark.sql.functions import when

SUCCESS = "success"
PENDING = "pending"
ERROR = "error"
CANCELLED = "cancelled"


def success_or_pending(condition: Column) -> Column:
    """Return ``success`` if the condition is true, otherwise ``pending``, since it may become true later."""
    return when(condition, SUCCESS).otherwise(PENDING)


def success_or_error(condition: Column) -> Column:
    """Return ``success`` if the condition is true, or the terminal ``error`` status if it is false or null."""
    return when(condition, SUCCESS).otherwise(ERROR)
