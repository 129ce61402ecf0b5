"""Skew-resistant alternatives to ordered window functions.

A window partitioned by a key processes all rows for that key in one task. These operators return the
same results, but split each group into chunks and exchange only one summary row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    floor,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    unix_seconds,
    xxhash64,
)

from tablegate.operators.joins import join_lookup, prefilter_facts, spread_join
from tablegate.sources.workspace import is_small, materialize, materialize_if_large

SLICE_SECONDS = 600

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def get_latest_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row of each group by ``order``, plus any additional group aggregates in ``totals``."""
    value_cols = [name for name in rows.columns if name not in by]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    # Spark uses sort-based aggregation for structs; a leading hash avoids comparing long, similar keys.
    aggregated = (
        rows.groupBy(xxhash64(*by).alias("_hash"), *by)
        .agg(latest_row, *totals)
        .drop("_hash")
    )
    agg_cols = aggregated.columns[len(by) + 1 :]
    return aggregated.select(*by, "_winner.*", *agg_cols).select(
        *rows.columns, *agg_cols
    )


def get_first_n_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in column ``name``.

    Spark also applies limits of up to 1,000 on the map side, so skewed groups are truncated before
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= count)


def get_first_n_distinct_rows(
    rows: DataFrame, by: Sequence[str], row_id: str, count: int, name: str
) -> DataFrame:
    """Like :func:`get_first_n_rows` ordered by ``row_id``, but deduplicate without shuffling the whole table.

    The ids are hashed into a few buckets. The minimum ids of ``count`` buckets are all distinct, so
    the largest of them is an upper bound on the result's ids, and only rows within it are deduplicated.
    """
    bucket_minimums = rows.groupBy(*by, pmod(xxhash64(row_id), 2 * count)).agg(
        F.min(row_id).alias("_bound")
    )
    upper_bounds = get_first_n_rows(bucket_minimums, by, ["_bound"], count, name).where(
        col(name) == count
    )
    with_bounds = join_lookup(
        rows, upper_bounds.select(*by, "_bound"), by, "left", nulls_match=True
    )
    candidates = with_bounds.where(
        col("_bound").isNull() | (col(row_id) <= col("_bound"))
    )
    return get_first_n_rows(
        candidates.select(*rows.columns).distinct(), by, [row_id], count, name
    )


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    name: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``.

    ``order`` must have no ties, other than duplicate rows removed by ``drop_copies``.

    A single range-partitioned sort balances the work regardless of skew. It is materialized because
    recomputing it could sample different range boundaries. Each row number is the row's position in
    its partition of the group plus the group's row count in all earlier partitions.
    """
    repartitioned = rows.repartitionByRange(*by, *order)
    sorted_rows = materialize(
        (repartitioned.distinct() if drop_copies else repartitioned)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_piece": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_rows.groupBy(*by, "_piece").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_end")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_piece"))
    offsets = partition_stats.select(
        *by, "_piece", (running_count - col("_end")).alias("_shift")
    )
    with_offsets = spread_join(
        sorted_rows, materialize_if_large(offsets), [*by, "_piece"], nulls_match=True
    )
    return with_offsets.select(
        *rows.columns, (col("_place") + col("_shift")).alias(name)
    )


def aggregate_preceding(
    rows: DataFrame,
    by: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows (null for the first row).

    Timestamps must be non-null and unique within a group. Unless the whole input is small, each group
    is split into time slices that are processed in parallel.
    """
    return _aggregate_over_time(rows, by, time_col, aggregates, asc_nulls_first)


def aggregate_following(
    rows: DataFrame,
    by: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like :func:`aggregate_preceding`, but over the group's following rows."""
    return _aggregate_over_time(rows, by, time_col, aggregates, desc_nulls_first)


def _aggregate_over_time(
    rows: DataFrame,
    by: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    sort_direction: Callable[[str], Column],
) -> DataFrame:
    def build_running_aggs(
        partition_cols: Sequence[str], order: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_direction(order))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    inputs = {name: value for name, (_, value) in aggregates.items()}
    if is_small(rows):
        return rows.withColumns(inputs).withColumns(build_running_aggs(by, time_col))

    time_slice = floor(unix_seconds(time_col) / SLICE_SECONDS)
    sliced = materialize(rows).withColumns({**inputs, "_slice": time_slice})
    slice_aggs = [
        agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
    ]
    # Seed each slice with the aggregate of the preceding slices, as one row whose null timestamp sorts first.
    seed_rows = (
        sliced.groupBy(*by, "_slice")
        .agg(*slice_aggs)
        .withColumns(build_running_aggs(by, "_slice"))
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_running_aggs([*by, "_slice"], time_col))
        .where(col(time_col).isNotNull())
        .drop("_slice")
    )


def forward_asof_join_min(
    probes: DataFrame, events: DataFrame, by: Sequence[str], time_col: str, value: str
) -> DataFrame:
    """Add to each probe row the minimum ``value`` among its group's events at or after its ``time_col``.

    This forward as-of join unions probes and events into one timeline, avoiding a pairwise range join.
    """
    timeline = (
        prefilter_facts(events, probes, by)
        .select(*by, time_col, value)
        .unionByName(probes.select(*by, time_col), allowMissingColumns=True)
        .groupBy(*by, time_col)
        .agg(F.min(value).alias(value))
    )
    with_following_min = aggregate_following(
        timeline, by, time_col, {"_later": (F.min, col(value))}
    )
    min_values = with_following_min.select(
        *by, time_col, least(value, "_later").alias(value)
    )
    return spread_join(probes, min_values, [*by, time_col], "left")
