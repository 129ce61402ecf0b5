import pytest
from pyarrow import fs
from pyspark.sql.functions import col

from tablegate.operators import freshness, presence
from tablegate.operators.objects import (
    list_common_prefixes,
    find_first_match,
    list_direct_children,
)
from tablegate.sources import inventory
from tablegate.sources.inventory import to_store_objects, list_files
from tests.helpers import at, collect_column, objects, collect_sorted_rows, watches


def test_urls_override_bucket_and_keys_match_literally(spark):
    objects_df = objects(spark, "a?b#c", {"bucket": "other", "object_key": "k"})
    watches_df = watches(
        spark,
        {"targets": ["a?b#c", "store://other/k"]},
        {"targets": ["k", "a*", None, "k"]},
        {},
    )
    assert collect_sorted_rows(presence.keys_present(watches_df, objects_df)) == [
        (1, 2, 0, None, "success", at(0)),
        (2, 2, 2, "a*", "pending", None),
        (3, 0, 0, None, "success", None),
    ]


def test_folder_check_ignores_partial_name_matches_and_files(spark):
    watches_df = watches(spark, {"targets": ["a", "ab", "ab/", "f", "ab/deep"]})
    verdicts_df = presence.check_folders_present(
        watches_df, objects(spark, "ab/deep/er/x", "f")
    )
    assert collect_sorted_rows(verdicts_df, "folder", "status") == [
        ("a/", "pending"),
        ("ab/", "success"),
        ("ab/deep/", "success"),
        ("f/", "pending"),
    ]


def test_listings_and_folder_checks_support_custom_delimiter(spark):
    objects_df = objects(spark, "a::x/y", "a::b::z", "a::b::w")
    watches_df = watches(spark, {"targets": ["a::"]})
    assert collect_sorted_rows(
        list_direct_children(watches_df, objects_df, "::"), "object_key"
    ) == [("a::x/y",)]
    assert collect_sorted_rows(
        list_common_prefixes(watches_df, objects_df, "::"), "folder", "key_count"
    ) == [("a::b::", 2)]
    folders_df = presence.check_folders_present(
        watches(spark, {"targets": ["a::b"]}), objects_df, "::"
    )
    assert collect_sorted_rows(folders_df, "folder", "status") == [
        ("a::b::", "success")
    ]


def test_listing_excludes_objects_whose_latest_version_has_null_size(spark):
    objects_df = objects(
        spark,
        "a/x",
        {"object_key": "a/x", "size": None},
        {"object_key": "a/y", "size": 0},
    )
    children_df = list_direct_children(
        watches(spark, {"targets": ["a/", None, "a/"]}), objects_df
    )
    assert collect_sorted_rows(children_df, "target_position", "object_key") == [
        (1, "a/y"),
        (3, "a/y"),
    ]


def test_first_match_returns_full_key(spark):
    objects_df = objects(spark, "in/b1", "in/a2", "in/a2", "in/a", "in/deep/a0")
    assert collect_sorted_rows(
        find_first_match(objects_df, "?[0-9]"), "object_key", "match_count"
    ) == [("in/a2", 2), ("in/deep/a0", 1)]


def test_conditions_apply_only_to_matched_objects(spark):
    objects_df = objects(
        spark,
        {"object_key": "d/x.csv", "size": 10},
        {"object_key": "d/_SUCCESS", "size": 0},
    )
    watches_df = watches(
        spark,
        {"targets": ["d/*.csv"]},
        {"targets": ["d/*", "d/x*"]},
        {"targets": ["d/*.csv", "e/*"]},
        {},
    )
    assert collect_sorted_rows(
        presence.check_objects(watches_df, objects_df, col("size") > 0)
    ) == [
        (1, 1, True, True, "success"),
        (2, 2, True, False, "pending"),
        (3, 1, True, True, "pending"),
        (4, 0, False, True, "success"),
    ]


def test_updated_after_cutoff_is_exclusive_and_missing_object_is_error(spark):
    watches_df = watches(
        spark,
        {"cutoff": at(-0.000001)},
        {"cutoff": at(0)},
        {},
        {"subject": "gone"},
        subject="k",
    )
    verdicts_df = freshness.check_updated_after(watches_df, objects(spark, "k"))
    assert collect_column(verdicts_df, "status") == [
        "success",
        "pending",
        "pending",
        "error",
    ]


def test_stale_first_match_stays_pending_despite_fresh_later_match(spark):
    stale = {"object_key": "in/a", "modified_at": at(5.9)}
    fresh = {"object_key": "in/b", "modified_at": at(99)}
    objects_df = objects(spark, stale, fresh)
    watches_df = watches(
        spark,
        {"cutoff": at(5)},
        {"cutoff": at(5.5)},
        {"pattern": "c*"},
        subject="in",
        pattern="*",
    )
    assert collect_sorted_rows(freshness.find_pickup_files(watches_df, objects_df)) == [
        (1, "in/a", at(5.9), "success"),
        (2, "in/a", at(5.9), "pending"),
        (3, None, None, "pending"),
    ]


def test_inventory_lists_hidden_and_empty_files_recursively(spark, tmp_path):
    root = tmp_path / "a root%20"
    files = {
        "top.csv": b"abc",
        "a/_SUCCESS": b"",
        "a/b c/é/.hidden": b"12345",
        "_logs/x:y": b"1",
    }
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    (root / "empty").mkdir()
    (root / "a" / "loop").symlink_to(root)
    listing = collect_sorted_rows(list_files(spark, str(root)))
    assert [(key, size) for key, size, _ in listing] == sorted(
        (key, len(content)) for key, content in files.items()
    )
    for key, _, modified_at in listing:
        assert modified_at.timestamp() == pytest.approx(
            (root / key).stat().st_mtime, abs=0.001
        )


def test_watch_detects_success_marker_on_local_filesystem(spark, tmp_path):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "_SUCCESS").touch()
    watches_df = watches(spark, {"targets": ["*/_SUCCESS"]}, {"targets": ["*.csv"]})
    verdicts_df = presence.patterns_present(
        watches_df, to_store_objects(list_files(spark, str(tmp_path)), "b")
    )
    assert collect_column(verdicts_df, "status") == ["success", "pending"]


def test_remote_listing_includes_file_sizes(tmp_path):
    (tmp_path / "day" / "inner").mkdir(parents=True)
    (tmp_path / "day" / "x").write_bytes(b"12")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    entries = sorted(
        entry[:2]
        for entry in inventory._list_children(remote_fs, tmp_path.name, "day/")
    )
    assert entries == [("day/inner/", None), ("day/x", 2)]


def test_inventory_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "absent"))
