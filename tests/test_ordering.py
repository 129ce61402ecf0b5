"""Test the skew-resistant ordering operators against plain Python reference implementations."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablegate.operators import ordering
from tests.helpers import at, make_df, collect_sorted_rows

GROUPS = ["hot"] * 6 + ["cold", None]


def test_row_numbers_are_consecutive_across_partitions_with_tied_timestamps(
    cluster_like,
):
    rng = random.Random(1)
    rows = [(rng.choice(GROUPS), 0, n) for n in rng.sample(range(3000), 3000)]
    numbered_df = ordering.with_row_number(
        make_df(cluster_like, "g string, t int, n int", *rows), ["g"], ["t", "n"], "no"
    )
    actual = collect_sorted_rows(numbered_df, "g", "n", "no")
    assert len(actual) == len(rows)
    for group in set(GROUPS):
        row_numbers = [row_number for g, _, row_number in actual if g == group]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_running_aggregates_span_time_buckets(any_size):
    rng = random.Random(2)
    rows = [
        (rng.choice(GROUPS), at(second), rng.choice([None, 1, 5]))
        for second in rng.sample(range(-3000, 3000), 80)
    ]
    df = make_df(any_size, "g string, t timestamp, v int", *rows)
    aggregations = {"total": (F.sum, col("v"))}

    def sum_where(group, predicate):
        return sum(v for g, t, v in rows if g == group and predicate(t) and v) or None

    expected_preceding = sorted((t, sum_where(g, t.__gt__)) for g, t, _ in rows)
    expected_following = sorted((t, sum_where(g, t.__lt__)) for g, t, _ in rows)
    assert (
        collect_sorted_rows(
            ordering.aggregate_preceding(df, ["g"], "t", aggregations), "t", "total"
        )
        == expected_preceding
    )
    assert (
        collect_sorted_rows(
            ordering.aggregate_following(df, ["g"], "t", aggregations), "t", "total"
        )
        == expected_following
    )


def test_asof_join_includes_exact_timestamp_match(spark):
    events_df = make_df(
        spark,
        "g string, t timestamp, v int",
        ("a", at(10), 1),
        ("a", at(5000), 2),
        ("b", at(9000), 0),
    )
    probes_df = make_df(
        spark,
        "g string, t timestamp",
        *(("a", at(second)) for second in (0, 10, 10, 11, 5001))
    )
    actual = collect_sorted_rows(
        ordering.forward_asof_join_min(probes_df, events_df, ["g"], "t", "v"), "t", "v"
    )
    assert [value for _, value in actual] == [1, 1, 1, 2, None]


def test_first_n_distinct_rows_ignores_duplicates(spark):
    rows = [("a", 0)] * 200 + [("a", n) for n in range(500)] + [(None, 7), (None, 7)]
    first_n_df = ordering.get_first_n_distinct_rows(
        make_df(spark, "g string, n int", *rows), ["g"], "n", 3, "no"
    )
    assert collect_sorted_rows(first_n_df) == [
        (None, 7, 1),
        ("a", 0, 1),
        ("a", 1, 2),
        ("a", 2, 3),
    ]


def test_latest_row_preserves_null_values(spark):
    df = make_df(
        spark,
        "k int, v string, t int, id int",
        (1, "old", 1, 9),
        (1, "tie", 2, 1),
        (1, None, 2, 2),
    )
    assert collect_sorted_rows(
        ordering.get_latest_rows(df, ["k"], ["t", "id"], count("*").alias("n"))
    ) == [(1, None, 2, 2, 3)]
