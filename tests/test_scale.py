"""Tests for inputs too large to broadcast, simulated using a session with very low size thresholds."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif

from tablegate.operators import ordering
from tablegate.operators.joins import (
    join_lookup,
    join_fact_summary,
    prefilter_facts,
    spread_join,
)
from tablegate.operators.matching import ancestor_join
from tablegate.operators.ordering import with_row_number
from tablegate.plans.catalog import get_jobs_by_name
from tablegate.sources.storage import Location
from tablegate.sources.tables import DeclaredTable
from tablegate.sources.workspace import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
    run_concurrently,
)
from tablegate.stores.loads import BatchLoader
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows

SIZE_DEPENDENT_JOBS = """
    match_prefix match_wildcard remote_file_pickup named_partitions_present upstream_task_status check_interval_ratio
    upload_complete_gate job_outcomes failed_job_log_tail merge_log_streams table_preview
    check_folders_with_user_function job_wait_with_limits log_positions
""".split()


def test_spread_join_splits_skewed_key_despite_aggregate_on_join_key(cluster_like):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = cluster_like.range(60_000, numPartitions=12).withColumn(
        "k", expr("if(id % 3 = 0, 0, id % 5000)")
    )
    totals_df = facts_df.groupBy("k").agg(F.sum("id").alias("total"))

    def get_final_plan(joined_df):
        summary_df = joined_df.agg(count("*"), F.max(col("id") + col("total")))
        assert summary_df.collect()[0][0] == 60_000
        return get_physical_plan(summary_df)

    assert "skew=true" not in get_final_plan(facts_df.join(totals_df, "k"))
    assert "skew=true" in get_final_plan(spread_join(facts_df, totals_df, ["k"]))


def test_spread_join_supports_mixed_integer_keys_and_optional_null_safe_matching(spark):
    left_df = make_df(spark, "k int", (1,), (None,))
    right_df = make_df(spark, "k bigint, v int", (1, 5), (None, 6), (2**40, 7))
    assert collect_sorted_rows(spread_join(left_df, right_df, ["k"], "left")) == [
        (None, None),
        (1, 5),
    ]
    assert collect_sorted_rows(
        spread_join(left_df, right_df, ["k"], nulls_match=True)
    ) == [(None, 6), (1, 5)]


def test_joins_preserve_duplicate_rows_at_any_input_size(any_size):
    df = make_df(any_size, "path string", *[("a/b",)] * 100)
    assert join_lookup(df, df.distinct(), ["path"]).count() == 100
    assert (
        ancestor_join(
            df, col("path"), make_df(any_size, "folder string", ("a/",)), "folder"
        ).count()
        == 100
    )


def test_merge_log_streams_shuffles_messages_once(spark, small_data):
    with mock.patch.object(
        ordering, "materialize", wraps=materialize
    ) as materialize_spy:
        get_jobs_by_name()["merge_log_streams"](spark, small_data)
    assert get_physical_plan(materialize_spy.call_args.args[0]).count("Exchange") == 1


def test_small_key_set_prefilters_facts_before_aggregation(cluster_like):
    result_df = join_fact_summary(
        cluster_like.range(3),
        cluster_like.range(100_000),
        ["id"],
        lambda facts_df: facts_df.groupBy("id").count(),
    )
    assert collect_sorted_rows(result_df) == [(0, 1), (1, 1), (2, 1)]
    plan = get_physical_plan(result_df)
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_large_key_set_skips_fact_prefilter(cluster_like):
    facts_df = cluster_like.range(100_000)
    assert prefilter_facts(facts_df, cluster_like.range(50_000), ["id"]) is facts_df


def test_scans_push_down_kind_filter_and_prune_columns(spark, small_data):
    plan = get_physical_plan(get_jobs_by_name()["keys_present"](spark, small_data))
    assert "EqualTo(kind,keys)" in plan
    assert "ReadSchema: struct<bucket:string,object_key:string>" in plan


def test_task_retries_do_not_double_count_rows(spark, root, database):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(1000, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    df = df.withColumn("g", nullif(col("id") % 4, lit(0)))
    report = DeclaredTable(f"{database}.t", "id BIGINT, g BIGINT NOT NULL").append(df)
    assert (report.loaded, report.rejected, spark.table(f"{database}.t").count()) == (
        750,
        250,
        750,
    )
    assert collect_sorted_rows(
        with_row_number(df, ["g"], ["id"], "no"), "id", "no"
    ) == [(n, n // 4 + 1) for n in range(1000)]
    loader = BatchLoader(root, df.schema, {})
    loader.submit(df, col("g"))
    assert collect_sorted_rows(loader.summary()) == [
        (batch, 1, 250) for batch in (None, "1", "2", "3")
    ]


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch():
        [temp_file] = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()[0]]
        )
        assert Location(spark, temp_file).exists()
    assert not Location(spark, temp_file).exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_folder_raises(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_session)
