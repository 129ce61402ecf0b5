import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tablegate.operators.listings import diff_listings, check_keys_unchanged
from tablegate.operators.sessions import upload_sessions
from tablegate.sources.datasets import SCHEMAS
from tests.helpers import (
    at,
    make_df,
    listings,
    objects,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
    watches,
)


def replay_history_sequentially(watch, history, by_set):
    previous_keys = set(watch["previous_keys"])
    last_change_s = None
    for offset_s, keys in history:
        last_change_s = offset_s if last_change_s is None else last_change_s
        if (keys != previous_keys) if by_set else (len(keys) != len(previous_keys)):
            has_deletions = (
                bool(previous_keys - keys) if by_set else len(keys) < len(previous_keys)
            )
            if has_deletions and not watch["allow_delete"]:
                return "error", "deleted", at(offset_s), len(keys)
            last_change_s = offset_s
        elif offset_s - last_change_s >= watch["period_s"]:
            outcome = (
                ("success", "quiet")
                if len(keys) >= watch["min_objects"]
                else ("error", "too_few")
            )
            return *outcome, at(offset_s), len(keys)
        previous_keys = keys
    return "pending", None, None, None


@pytest.mark.parametrize("by_set", [False, True])
def test_check_keys_unchanged_matches_reference_implementation(any_size, by_set):
    rng = random.Random(3)
    watch_records, polls, expected = [], [], []
    for watch_id in range(1, 301):
        watch = {
            "previous_keys": rng.sample("abc", rng.randint(0, 2)),
            "period_s": rng.choice([0, 200, 1000]),
            "min_objects": rng.randint(0, 2),
            "allow_delete": rng.random() < 0.7,
        }
        history, keys = [], set(watch["previous_keys"])
        for offset_s in sorted(rng.sample(range(0, 4000, 200), rng.randint(0, 12))):
            keys = (
                keys
                if rng.random() < 0.5
                else set(rng.sample("abc", rng.randint(0, 3)))
            )
            history.append((offset_s, keys))
            polls += [
                {"watch_id": watch_id, "polled_at": at(offset_s), "object_key": key}
                for key in keys or [None]
            ] * 2
        watch_records.append(watch)
        expected.append(
            (watch_id, *replay_history_sequentially(watch, history, by_set))
        )
    verdicts_df = check_keys_unchanged(
        watches(any_size, *watch_records),
        table(any_size, "listing_polls", *polls),
        by_set,
    )
    assert collect_sorted_rows(verdicts_df) == expected


def test_replaced_key_is_unchanged_by_count_but_deleted_by_set(spark):
    watches_df = watches(spark, {"period_s": 60, "allow_delete": False})
    polls_df = listings(spark, (0, "a"), (60, "b"))
    assert collect_sorted_rows(
        check_keys_unchanged(watches_df, polls_df, by_set=False), "reason"
    ) == [("quiet",)]
    assert collect_sorted_rows(
        check_keys_unchanged(watches_df, polls_df, by_set=True), "reason"
    ) == [("deleted",)]


def test_diff_shuffles_each_polled_key_once(cluster_like):
    polls = [
        (watch_id, at(offset_s), key)
        for watch_id in range(50)
        for offset_s in range(10)
        for key in "abcd"
    ]
    changes_df = diff_listings(make_df(cluster_like, SCHEMAS["listing_polls"], *polls))
    assert count_shuffled_rows(changes_df) == len(polls)
    assert collect_sorted_rows(changes_df) == [
        (watch_id, at(0), key, "added") for watch_id in range(50) for key in "abcd"
    ]


def test_diff_distributes_large_watch_across_partitions(cluster_like, monkeypatch):
    monkeypatch.setattr("tablegate.operators.listings.MAX_GATHERED_ROWS", 100)
    cluster_like.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    polls_df = make_df(
        cluster_like,
        SCHEMAS["listing_polls"],
        *((1, at(0), str(n)) for n in range(1000)),
    )
    rows_per_partition = Counter(
        collect_sorted_rows(diff_listings(polls_df).select(spark_partition_id()))
    )
    assert rows_per_partition.total() == 1000 and max(rows_per_partition.values()) < 200


@pytest.mark.parametrize(
    "gathered_rows",
    [0, 25, 1000],
    ids=["none gathered", "some gathered", "all gathered"],
)
def test_diff_matches_set_differences_with_duplicates_and_nulls(
    cluster_like, monkeypatch, gathered_rows
):
    monkeypatch.setattr("tablegate.operators.listings.MAX_GATHERED_ROWS", gathered_rows)
    rng = random.Random(5)
    polls = [(None, at(0), "a"), (None, at(1), "b"), (1, None, "z"), (999, None, "z")]
    expected = []
    for watch_id in range(100):
        previous_keys = set()
        for offset_s in sorted(
            rng.sample(
                [-86400, 0, 0.000001, 0.000002, 1, 599, 600, 5000, 1e7],
                rng.randint(1, 9),
            )
        ):
            keys = (
                previous_keys
                if rng.random() < 0.3
                else set(rng.sample(["", "a", "A", "a "], rng.randint(0, 4)))
            )
            listed_keys = (
                sorted(keys) if keys and rng.random() < 0.8 else [*sorted(keys), None]
            )
            polls += [
                (watch_id, at(offset_s), key)
                for key in listed_keys
                for _ in range(rng.randint(1, 3))
            ]
            expected += [
                (watch_id, at(offset_s), key, "added" if key in keys else "deleted")
                for key in keys ^ previous_keys
            ]
            previous_keys = keys
    rng.shuffle(polls)
    polls_df = make_df(cluster_like, SCHEMAS["listing_polls"], *polls)
    assert collect_sorted_rows(diff_listings(polls_df)) == sorted(expected)
    assert collect_sorted_rows(diff_listings(polls_df.limit(0))) == []


def test_arrival_exactly_one_period_later_extends_session(spark):
    arrivals = [
        ("p/a", 0),
        ("p/b", 60),
        ("p/c", 120.000001),
        ("p/a", 150),
        ("q/z", 170),
        ("p/d", 400),
    ]
    objects_df = objects(
        spark,
        *(
            {"object_key": key, "modified_at": at(offset_s)}
            for key, offset_s in arrivals
        ),
    )
    sessions_df = upload_sessions(
        watches(spark, {"subject": "p/", "period_s": 60, "min_objects": 2}),
        objects_df,
        at(459),
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, at(0), at(60), 2, "success"),
        (1, at(120.000001), at(120.000001), 1, "error"),
        (1, at(400), at(400), 1, "pending"),
    ]
