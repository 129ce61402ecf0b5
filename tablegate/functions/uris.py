"""Build and parse the URIs that tasks use to reference stored results.

inline     ``warehouse://host?&table=DB.SCHEMA.TABLE&key=dag/task/run/key``
offloaded  ``warehouse://host?&stage=DB.SCHEMA.STAGE&key=dag/task/run/key.json``

Mapped task instances append ``&map_index=n``. Values are not percent-encoded.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    instr,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from tablegate.functions.values import parse_integer

SCHEME = "warehouse://"
TABLE_TIER = "table"
STAGE_TIER = "stage"
UNMAPPED = -1

_EXTENSION = ".json"
_KEY_PARTS = ("dag_id", "task_id", "run_id", "result_key")


@dataclass(frozen=True)
class ResultLocation:
    """The host, table and stage referenced by result URIs."""

    host: str
    table: str
    stage: str

    def __post_init__(self) -> None:
        for name in (self.table, self.stage):
            parts = name.split(".")
            if len(parts) != 3 or not all(parts):
                raise ValueError(f"{name!r} is not of the form database.schema.name")

    def uri(self, tier: Column) -> Column:
        """Build the URI for each result row, given its storage tier."""
        key = concat_ws("/", *_KEY_PARTS)
        inline_query = concat(lit(f"&table={self.table}&key="), key)
        offloaded_query = concat(lit(f"&stage={self.stage}&key="), key, lit(_EXTENSION))
        map_index_param = concat(lit("&map_index="), col("map_index").cast("string"))
        return concat(
            lit(f"{SCHEME}{self.host}?"),
            when(tier == STAGE_TIER, offloaded_query).otherwise(inline_query),
            when(col("map_index") != UNMAPPED, map_index_param).otherwise(""),
        )


def uri_pairs(uri: Column) -> Column:
    """Extract a URI's query string, with an ``&`` before every key-value pair. Return null for other schemes."""
    pairs = concat(lit("&"), substr(uri, instr(uri, "?") + 1))
    return when(uri.startswith(SCHEME) & uri.contains("?"), pairs)


def uri_parameters(pairs: Column) -> Column:
    """Extract the first ``table``, ``stage``, ``key`` and ``map_index`` from a query string, each null if absent."""

    def get_first_value(name: str) -> Column:
        start = instr(pairs, f"&{name}=")
        return when(
            start > 0, substring_index(substr(pairs, start + len(name) + 2), "&", 1)
        ).alias(name)

    return struct(*map(get_first_value, ("table", "stage", "key", "map_index")))


def result_key(parameters: Column) -> Column:
    """Return ``struct(dag_id, task_id, run_id, result_key, map_index)``, or null if the parameters are malformed."""
    key = parameters["key"]
    is_offloaded = parameters["stage"].isNotNull()
    raw_map_index = parameters["map_index"]
    extension_length = when(
        is_offloaded & key.endswith(_EXTENSION), len(_EXTENSION)
    ).otherwise(0)
    parts = split(left(key, length(key) - extension_length), "/")
    map_index = when(raw_map_index.isNull(), UNMAPPED).otherwise(
        parse_integer(raw_map_index, "int")
    )
    has_location = is_offloaded | parameters["table"].isNotNull()
    fields = [
        get(parts, position).alias(name) for position, name in enumerate(_KEY_PARTS)
    ]
    is_valid = has_location & (size(parts) == len(_KEY_PARTS)) & map_index.isNotNull()
    return when(is_valid, struct(*fields, map_index.alias("map_index")))
