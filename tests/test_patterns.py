"""Test wildcard, glob and prefix matching against the Python standard library."""

import glob
from fnmatch import fnmatchcase
from itertools import product
from pathlib import Path
from unittest import mock

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablegate.operators import matching, presence
from tablegate.operators.joins import spread_join
from tablegate.operators.matching import prefix_join, wildcard_join
from tablegate.operators.objects import match_wildcard
from tablegate.operators.presence import check_objects, match_path_glob
from tests.helpers import (
    at,
    collect_column,
    make_df,
    largest_join,
    objects,
    collect_sorted_rows,
    count_shuffled_rows,
    watches,
)

KEYS = st.sets(st.text("ab/.-]^\\\n😀", max_size=5), min_size=150, max_size=150)
CHAR_CLASSES = ["[ab]", "[!a]", "[a-b]", "[^-]", "[]-a]", "[/a/]"]
TOKENS = ["*", "*", "?", "a", "b", "/", "/a/", ".", "\\", "😀", "]", "[", *CHAR_CLASSES]
PATTERNS = st.sets(
    st.lists(st.sampled_from(TOKENS), max_size=4).map("".join),
    min_size=150,
    max_size=150,
)
NAMES = ["a", "b", "ab", ".a", ""]
PATHS = st.sets(
    st.lists(st.sampled_from(NAMES), min_size=1, max_size=4).map("/".join),
    min_size=100,
    max_size=100,
)
SEGMENTS = st.sampled_from([*NAMES, "*", "**", "**", "a**", "?", ".*", "*b", "[!a]"])
GLOBS = st.lists(
    st.tuples(st.lists(SEGMENTS, min_size=1, max_size=4), st.booleans()),
    min_size=200,
    max_size=200,
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_bucket_df(spark, column, values):
    return make_df(
        spark, f"bucket string, {column} string", *(("b", value) for value in values)
    )


def collect_wildcard_matches(spark, patterns, keys):
    return collect_sorted_rows(
        wildcard_join(
            objects(spark, *keys), make_bucket_df(spark, "pattern", patterns)
        ),
        "pattern",
        "object_key",
    )


@FEW_LARGE_EXAMPLES
@given(PATTERNS, KEYS)
def test_wildcard_join_matches_fnmatch(spark, patterns, keys):
    expected = sorted(
        (pattern, key)
        for pattern in patterns
        for key in keys
        if fnmatchcase(key, pattern)
    )
    assert collect_wildcard_matches(spark, patterns, keys) == expected


@FEW_LARGE_EXAMPLES
@given(KEYS, KEYS)
def test_prefix_join_returns_each_pair_once(spark, prefixes, keys):
    pairs_df = prefix_join(
        objects(spark, *keys), make_bucket_df(spark, "prefix", prefixes)
    )
    assert collect_sorted_rows(pairs_df, "prefix", "object_key") == sorted(
        (p, k) for p in prefixes for k in keys if k.startswith(p)
    )


@FEW_LARGE_EXAMPLES
@given(GLOBS, PATHS)
def test_path_glob_matches_segment_by_segment_reference(spark, globs, keys):
    def matches_glob(segments, path_parts, recursive):
        if not segments:
            return True
        segment = segments[0]
        name = path_parts[0] if path_parts else ""
        is_match = (
            bool(name)
            and fnmatchcase(name, segment)
            and (segment.startswith(".") or not name.startswith("."))
        )
        if recursive and segment == "**":
            return matches_glob(segments[1:], path_parts, recursive) or (
                is_match and matches_glob(segments, path_parts[1:], recursive)
            )
        return is_match and matches_glob(segments[1:], path_parts[1:], recursive)

    watches_df = watches(
        spark,
        *(
            {"subject": "/".join(segments), "is_recursive": recursive}
            for segments, recursive in globs
        ),
    )
    files = [key.split("/") for key in keys if not key.endswith("/")]
    expected = [
        sum(matches_glob(segments, path_parts, recursive) for path_parts in files)
        for segments, recursive in globs
    ]
    assert (
        collect_column(match_path_glob(watches_df, objects(spark, *keys)), "file_count")
        == expected
    )


def test_character_class_edge_cases_match_fnmatch(spark):
    patterns = (
        r"[]] [!]] [] [!] [z-a] [!z-a] [a-] [-a] [a&&b] [[] [\] [a-c-e] \E".split()
    )
    keys = [*"]!-&[\\abdez", "[]", "[!]", "\\E"]
    assert collect_wildcard_matches(spark, patterns, keys) == sorted(
        (p, k) for p in patterns for k in keys if fnmatchcase(k, p)
    )


def test_patterns_sharing_longest_literal_avoid_join_explosion(spark):
    patterns = [f"*/long_table_name/*/c{n:04d}/*.csv" for n in range(500)]
    keys = [pattern.replace("*", "x") for pattern in patterns]
    with largest_join(matching) as get_max_join_rows:
        assert collect_wildcard_matches(spark, patterns, keys) == list(
            zip(patterns, keys)
        )
    assert get_max_join_rows() <= 2 * 500


def test_unmatched_key_substrings_are_filtered_before_join(spark):
    keys = [f"raw/orders/day={day:03d}/part.csv" for day in range(1000)]
    with mock.patch.object(matching, "spread_join", wraps=spread_join) as join_spy:
        assert collect_wildcard_matches(spark, ["*/day=007/*.csv"], keys) == [
            ("*/day=007/*.csv", keys[7])
        ]
    assert join_spy.call_args.args[0].count() < 20


def test_checksum_collisions_do_not_affect_matches(spark):
    numbers = range(2 * matching.CHECKSUM_VALUES)
    actual = collect_wildcard_matches(
        spark, [f"{n}.*" for n in numbers], [f"{2 * n}.csv" for n in numbers]
    )
    assert actual == sorted((f"{n}.*", f"{n}.csv") for n in numbers[::2])


def test_match_wildcard_skips_nulls_and_deduplicates(any_size):
    watches_df = watches(
        any_size,
        {"targets": ["*/b/*", "*/b/*", None, ""]},
        {"targets": ["*"], "scope": None},
        {"targets": None},
        {"targets": ["a/*"]},
    )
    latest_version = {
        "version_id": 0,
        "object_key": "a/b/c",
        "size": None,
        "modified_at": at(1),
    }
    objects_df = objects(
        any_size,
        "a/b/c",
        latest_version,
        latest_version,
        "",
        "a/",
        {},
        {"object_key": "a/x", "bucket": None},
    )
    actual = collect_sorted_rows(
        match_wildcard(watches_df, objects_df),
        "watch_id",
        "pattern",
        "object_key",
        "size",
    )
    assert actual == [
        (1, "", "", 1),
        (1, "*/b/*", "a/b/c", None),
        (4, "a/*", "a/", 1),
        (4, "a/*", "a/b/c", None),
    ]


def test_watches_sharing_broad_pattern_avoid_join_explosion(spark):
    watches_df = watches(spark, *({"targets": ["*.csv", f"{n}.*"]} for n in range(300)))
    objects_df = objects(
        spark,
        *(f"{n}.{extension}" for n in range(300) for extension in ("csv", "done")),
    )
    with largest_join(presence) as get_max_join_rows:
        assert (
            collect_column(
                check_objects(watches_df, objects_df, col("size") > 0), "object_count"
            )
            == [301] * 300
        )
    assert get_max_join_rows() <= 2 * 300


def test_non_broadcast_glob_join_shuffles_each_nested_file_once(cluster_like):
    watches_df = watches(
        cluster_like,
        {"subject": "*/*/*/7/0.csv"},
        *({"subject": f"a/b/c/{n}/*.txt"} for n in range(1000)),
    )
    keys = [f"a/b/c/{folder}/{name}.csv" for folder in range(50) for name in range(200)]
    verdicts_df = match_path_glob(watches_df, objects(cluster_like, *keys))
    assert count_shuffled_rows(verdicts_df) < 1.5 * len(keys)
    assert collect_column(verdicts_df, "file_count") == [1] + [0] * 1000


def test_globs_match_files_and_folders_and_skip_nulls(any_size):
    keys = [
        "a",
        "a/b",
        "a/b/",
        "a/b/c",
        "a/b/c/d",
        "a/bc",
        "a/c",
        "a//b",
        "/a",
        "",
        "😀/\n",
    ]
    objects_df = objects(
        any_size, *keys, *keys, {}, {"object_key": "a/b", "bucket": None}
    )
    expected = {
        "a": (7, "a"),
        "a/b": (3, "a/b"),
        "a/b/**": (3, "a/b"),
        "a/b/*": (2, "a/b/c"),
        "a/c": (1, "a/c"),
        "*/b/c": (2, "a/b/c"),
        "😀/\n": (1, "😀/\n"),
        "a/b/": (0, None),
        "": (0, None),
        None: (0, None),
    }
    watch_records = [
        *({"subject": subject} for subject in expected),
        {"subject": "a", "scope": None},
    ]
    verdicts_df = match_path_glob(
        watches(any_size, *watch_records, is_recursive=True), objects_df
    )
    actual = collect_sorted_rows(verdicts_df, "watch_id", "file_count", "first_key")
    assert [row[1:] for row in actual] == [*expected.values(), (0, None)]


def test_wildcard_join_preserves_duplicate_rows_at_every_depth(any_size):
    paths = [
        "".join(chars) for length in range(5) for chars in product("ab/", repeat=length)
    ]
    patterns = [path + suffix for path in paths for suffix in ("", "*", "*/", "*/?")]
    keys = paths * 2
    expected = sorted(
        (pattern, key)
        for pattern in patterns
        for key in keys
        if fnmatchcase(key, pattern)
    )
    assert collect_wildcard_matches(any_size, patterns, keys) == expected
    assert collect_wildcard_matches(any_size, ["a/*"], keys) == [
        pair for pair in expected if pair[0] == "a/*"
    ]
    assert (
        collect_wildcard_matches(any_size, [], keys)
        == collect_wildcard_matches(any_size, patterns, [])
        == []
    )


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    assert collect_wildcard_matches(spark, ["*a" * 30 + "*[b]"], ["a" * 800]) == []


def test_glob_file_counts_match_python_glob(spark, tmp_path):
    keys = [
        "a/x.csv",
        "a/.h.csv",
        "a/b/y.csv",
        "a/b/c/z.csv",
        "a/.d/w.csv",
        "ab/x.csv",
        "top.csv",
        "a/b/[1].txt",
    ]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).touch()
    subjects = "a a* *.csv a/* a/.* **/*.csv a/**/z.csv **/a/x.csv */b/* a/?/[!x].csv a/b/[[]1].txt b".split()
    watch_records = [
        {"subject": subject, "is_recursive": recursive}
        for subject in subjects
        for recursive in (False, True)
    ]

    def count_files_on_disk(subject, is_recursive):
        matches = glob.glob(subject, root_dir=tmp_path, recursive=is_recursive)
        return sum(
            any(Path(key).is_relative_to(match) for match in matches) for key in keys
        )

    verdicts_df = match_path_glob(
        watches(spark, *watch_records), objects(spark, *keys, *keys, "b/")
    )
    assert collect_column(verdicts_df, "file_count") == [
        count_files_on_disk(**watch) for watch in watch_records
    ]
