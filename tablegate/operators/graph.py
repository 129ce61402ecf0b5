"""Shortest paths in a directed graph of arbitrary depth, which may contain cycles."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    log2,
    posexplode,
    struct,
)

from tablegate.functions.values import is_true
from tablegate.operators.joins import join_fact_summary, spread_join
from tablegate.sources.workspace import materialize, run_concurrently

# Each level of jumps (shortcut edges) is capped at this multiple of the edge count, or SMALL_JOIN_ROWS if larger.
JUMP_GROWTH_LIMIT = 4
SMALL_JOIN_ROWS = 1_000_000
MAX_STORED_LEVELS = 16


def compute_shortest_paths(
    edges: DataFrame, origins: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return ``node``, ``origin`` and the minimum ``hops`` between them for every node reachable from the origins.

    ``edges`` has ``source`` and ``target`` columns, and ``origins`` is a single column of nodes. With
    ``nearest_only``, each node keeps only its nearest origin, with ties broken by the smallest origin.

    Each iteration extends the frontier of new or shortened paths along edges and jumps (shortcuts spanning 2, 4, 8
    or more edges). It also adds a level of jumps, so a chain of a thousand tables takes about ten iterations. Jumps
    through a hub (high-degree node) would cross join its incoming and outgoing edges, so they only start or end
    there, while path doubling continues in the rest of the graph.
    """
    key_cols = ["node"] if nearest_only else ["node", "origin"]
    initial_paths = (
        origins.toDF("node")
        .distinct()
        .select("node", col("node").alias("origin"), lit(0).alias("hops"))
    )
    path_levels = [materialize(initial_paths)]
    longest_jumps = edges.select("source", "target", lit(1).alias("length"))
    frontier = path_levels[0]
    jumps = longest_jumps
    row_budget = max(JUMP_GROWTH_LIMIT * longest_jumps.count(), SMALL_JOIN_ROWS)

    while True:
        known_paths = reduce(DataFrame.unionByName, path_levels)
        if len(path_levels) > MAX_STORED_LEVELS:
            path_levels = [
                known_paths := materialize(
                    _select_shortest_paths(known_paths, key_cols)
                )
            ]
        (frontier, frontier_size), longest_jumps = run_concurrently(
            edges.sparkSession,
            [
                partial(_extend, known_paths, frontier, jumps, key_cols),
                partial(_double_jumps, longest_jumps, row_budget),
            ],
        )
        if not frontier_size:
            return _select_shortest_paths(known_paths, key_cols)
        path_levels.append(frontier)
        jumps = jumps if longest_jumps is None else jumps.unionByName(longest_jumps)


def _select_shortest_paths(paths: DataFrame, pair: list[str]) -> DataFrame:
    shortest = paths.groupBy(*pair).agg(F.min(struct("hops", "origin")).alias("best"))
    return shortest.select("node", "best.origin", "best.hops")


def _extend(
    known: DataFrame, fresh: DataFrame, jumps: DataFrame, pair: list[str]
) -> tuple[DataFrame, int]:
    """Extend the frontier ``fresh`` by one jump, and return the new or improved paths and their count."""
    candidates = spread_join(
        fresh.withColumnRenamed("node", "source"), jumps, ["source"]
    ).select(
        col("target").alias("node"),
        "origin",
        (col("hops") + col("length")).alias("hops"),
    )
    path_cost = struct("hops", "origin")
    observation = Observation()
    with_known_cost = join_fact_summary(
        _select_shortest_paths(candidates, pair),
        known,
        pair,
        lambda paths: paths.groupBy(*pair).agg(F.min(path_cost).alias("known")),
    )
    improved = with_known_cost.where(~is_true(col("known") <= path_cost)).drop("known")
    return (
        materialize(improved.observe(observation, count("*").alias("paths"))),
        observation.get["paths"],
    )


def _double_jumps(jumps: DataFrame | None, budget: int) -> DataFrame | None:
    """Build jumps of twice the length, skipping hubs to stay within ``budget`` rows. Return None if no node qualifies."""
    if jumps is None:
        return None
    endpoints = jumps.select(
        posexplode(array("source", "target")).alias("is_target", "via")
    )
    paths_through = F.sum("is_target").cast("double") * F.sum(1 - col("is_target"))
    nodes = (
        endpoints.groupBy("via")
        .agg(paths_through.alias("paths"))
        .withColumn("rank", floor(log2("paths")))
        .dropna()
    )
    max_rank = None
    # Safe to collect: there is only one row per power of two.
    for rank, path_count in sorted(nodes.groupBy("rank").agg(F.sum("paths")).collect()):
        if (budget := budget - path_count) >= 0:
            max_rank = rank
    if max_rank is None:
        return None
    first_halves = spread_join(
        jumps.toDF("source", "via", "half"),
        nodes.where(col("rank") <= max_rank),
        ["via"],
    )
    joined = spread_join(first_halves, jumps.toDF("via", "target", "length"), ["via"])
    # Drop self-loops, which are never part of a shortest path.
    doubled = joined.where(col("source") != col("target")).withColumn(
        "length", 2 * col("length")
    )
    return materialize(doubled.select("source", "target", "length").distinct())
