"""Check that required tables and partitions are registered, complete and backed by files.

``partitions`` has one row per registration: ``table_schema``, ``table_name``, ``spec``, ``created_at``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    lag,
    lit,
    size,
    split,
    struct,
    substring,
    when,
)

from tablegate.functions import specs
from tablegate.functions.paths import ensure_trailing_delimiter, url_bucket, url_key
from tablegate.functions.status import ERROR, success_or_pending
from tablegate.functions.values import entries, is_true, coalesce_zero
from tablegate.operators.joins import prefilter_facts, spread_join
from tablegate.operators.objects import current_objects, with_folder_and_name
from tablegate.operators.ordering import get_latest_rows
from tablegate.operators.verdicts import with_readiness_status

TABLE_KEYS = ["table_schema", "table_name"]
REQUIREMENT_KEYS = [*TABLE_KEYS, "pieces"]
COMPLETION_MARKER = "_SUCCESS"


def tables_present(watches: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Check whether ``catalog_columns`` lists each watch's table (``subject``) in its schema (``scope``)."""
    tables = catalog_columns.groupBy(
        col("table_schema").alias("scope"), col("table_name").alias("subject")
    )
    return spread_join(watches, tables.count(), ["scope", "subject"], "left").select(
        "watch_id",
        coalesce_zero("count").alias("column_count"),
        success_or_pending(col("count") > 0).alias("status"),
    )


def match_partitions(requirements: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the number of matching specs and their earliest creation time, per distinct table and ``pieces``.

    A spec matches if it contains every ``column=value`` pair in ``pieces``. Each requirement is joined on
    its most selective pair, and the other pairs are applied as a filter. This avoids join fan-out on a
    pair that most partitions share, such as a region.
    """
    partitions = prefilter_facts(partitions, requirements, TABLE_KEYS)
    registered = partitions.groupBy(*TABLE_KEYS, "spec").agg(
        F.min("created_at").alias("created_at")
    )
    registered_pairs = registered.withColumn(
        "piece", explode(specs.parse_partition_spec(col("spec")))
    )
    pair_occurrences = partitions.select(
        *TABLE_KEYS, explode(split("spec", "/")).alias("piece")
    )
    required_pairs = requirements.select(
        *REQUIREMENT_KEYS, explode("pieces").alias("piece")
    )
    rarest_pairs = (
        spread_join(
            required_pairs,
            pair_occurrences.groupBy(*TABLE_KEYS, "piece").count(),
            [*TABLE_KEYS, "piece"],
            "left",
        )
        .groupBy(*REQUIREMENT_KEYS)
        .agg(F.min(struct(coalesce_zero("count"), "piece"))["piece"].alias("piece"))
    )
    return (
        spread_join(registered_pairs, rarest_pairs, [*TABLE_KEYS, "piece"])
        .where(size(array_except("pieces", split("spec", "/"))) == 0)
        .groupBy(*REQUIREMENT_KEYS)
        .agg(count("*").alias("match_count"), F.min("created_at").alias("seen_at"))
    )


def required_clauses(watches: DataFrame, *carried: Column | str) -> DataFrame:
    """Return one row per watch, with its table and its ``clause`` parsed into ``pieces`` (null if malformed)."""
    return watches.select(
        "watch_id",
        col("clause").alias("target"),
        coalesce("scope", lit(specs.DEFAULT_SCHEMA)).alias("table_schema"),
        col("subject").alias("table_name"),
        specs.parse_partition_clause(col("clause")).alias("pieces"),
        *carried,
    )


def partitions_present(watches: DataFrame, partitions: DataFrame) -> DataFrame:
    """Check whether the table ``subject`` in schema ``scope`` has a partition that satisfies ``clause``.

    A clause may specify a subset of the partition columns. A malformed clause gets an error status.
    """
    requirements = required_clauses(watches)
    is_valid = col("pieces").isNotNull()
    counts = spread_join(
        requirements,
        match_partitions(requirements, partitions),
        REQUIREMENT_KEYS,
        "left",
    ).select(
        "watch_id",
        when(is_valid, coalesce_zero("match_count")).alias("match_count"),
        "seen_at",
    )
    return with_readiness_status(
        counts, col("match_count") > 0, col("match_count").isNotNull()
    )


def required_partitions(watches: DataFrame, *carried: Column | str) -> DataFrame:
    """Return one row per watch and distinct ``target``, parsed into its table and ``pieces``.

    ``pieces`` is null for a malformed name. A watch without targets yields one row with a null target.
    """
    parsed_name = specs.parse_partition_name(col("target"))
    exploded = watches.withColumn("target", explode_outer(entries("targets")))
    return exploded.withColumns(parsed_name._asdict()).select(
        "watch_id", "target", *REQUIREMENT_KEYS, *carried
    )


def named_partitions_present(watches: DataFrame, partitions: DataFrame) -> DataFrame:
    """Check whether all partitions in ``targets`` exist. An empty list or a malformed name gets an error status."""
    requirements = required_partitions(watches)
    is_valid = col("pieces").isNotNull()
    counts = (
        spread_join(
            requirements,
            match_partitions(requirements, partitions),
            REQUIREMENT_KEYS,
            "left",
        )
        .groupBy("watch_id")
        .agg(
            count("target").alias("name_count"),
            count_if(col("target").isNotNull() & ~is_valid).alias("invalid_count"),
            count_if(is_valid & col("match_count").isNull()).alias("missing_count"),
            F.max("seen_at").alias("seen_at"),
        )
    )
    has_valid_names = (col("name_count") > 0) & (col("invalid_count") == 0)
    return with_readiness_status(counts, col("missing_count") == 0, has_valid_names)


def partition_gaps(partitions: DataFrame, day_column: str = "ds") -> DataFrame:
    """Return the missing date ranges between each table's first and last partition date."""
    days = partitions.select(
        *TABLE_KEYS, specs.extract_partition_date(col("spec"), day_column).alias("day")
    ).distinct()
    # The window processes one row per calendar day, regardless of the table's partition count.
    previous_day = lag("day").over(Window.partitionBy(*TABLE_KEYS).orderBy("day"))
    gaps = days.select(
        *TABLE_KEYS,
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).alias("missing_days"),
    )
    return gaps.where(col("missing_days") > 0)


def reconcile_with_files(partitions: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether each partition's latest ``location`` contains data files and a completion marker.

    Files starting with ``_`` or ``.`` are not data files. A location that is not a store URL gets an error status.
    """
    registrations = partitions.select(
        *TABLE_KEYS, "spec", "location", "created_at", "partition_id"
    )
    location = col("location")
    latest_locations = get_latest_rows(
        registrations, [*TABLE_KEYS, "spec"], ["created_at", "partition_id"]
    ).withColumns(
        {
            "bucket": url_bucket(location),
            "folder": url_key(ensure_trailing_delimiter(location)),
        }
    )
    is_data_file = ~substring("name", 1, 1).isin("_", ".")
    folder_stats = (
        with_folder_and_name(current_objects(objects))
        .groupBy("bucket", "folder")
        .agg(
            count_if(is_data_file).alias("files"),
            F.sum(when(is_data_file, col("size"))).alias("bytes"),
            bool_or(col("name") == COMPLETION_MARKER).alias("marked"),
        )
    )
    completion_status = success_or_pending(col("marked") & (col("files") > 0))
    return spread_join(
        latest_locations, folder_stats, ["bucket", "folder"], "left"
    ).select(
        *TABLE_KEYS,
        "spec",
        coalesce_zero("files").alias("file_count"),
        coalesce_zero("bytes").alias("total_bytes"),
        is_true(col("marked")).alias("has_marker"),
        when(col("bucket").isNull(), ERROR)
        .otherwise(completion_status)
        .alias("status"),
    )
