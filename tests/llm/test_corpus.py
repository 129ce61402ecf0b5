from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablegate.llm import corpus
from tablegate.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    bloom_filter_join,
    stored,
    with_shard,
)
from tablegate.sources.storage import Location
from tablegate.sources.workspace import materialize
from tests.helpers import largest_join, collect_sorted_rows


def make_doc_versions(spark, count: int, step: int = 1):
    return spark.range(0, count, step).select(
        col("id").alias("doc"), F.hash("id").alias("version")
    )


@pytest.mark.parametrize(
    "cells", [1, 5, 1 << 20], ids=["no filter", "crowded filter", "roomy filter"]
)
def test_bloom_filter_join_matches_plain_join_for_any_filter_size(spark, cells):
    left_df = make_doc_versions(spark, 1000)
    right_df = make_doc_versions(spark, 1000, 10).withColumn("found", lit(1))
    with mock.patch.object(corpus, "MAX_FILTER_CELLS", cells):
        for how in ("inner", "left", "left_anti"):
            assert collect_sorted_rows(
                bloom_filter_join(left_df, right_df, how)
            ) == collect_sorted_rows(left_df.join(right_df, corpus.DOC_KEY, how))


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(spark):
    with largest_join(corpus) as get_max_join_rows:
        bloom_filter_join(
            make_doc_versions(spark, 100_000),
            make_doc_versions(spark, 100_000, 100),
            "left",
        )
    assert 1000 <= get_max_join_rows() < 3000


def test_only_skewed_groups_are_sharded(spark):
    df = spark.range(3000).withColumn("group", expr("if(id % 3 = 0, 0, id)"))
    shard_sizes_df = (
        with_shard(df, ["group"], ["id"], lit(1), 100).groupBy("group", "shard").count()
    )
    assert shard_sizes_df.where("count > 150 OR (group != 0 AND shard != 0)").isEmpty()


def test_stored_deletes_intermediate_files_and_restores_conf(spark):
    intermediate_dfs = []
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)

    @stored
    def job(df):
        intermediate_dfs.append(materialize(df.repartition(2)))
        return intermediate_dfs[0]

    result_df = job(spark.range(3))
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
    assert (result_df.count(), spark.conf.get(SHUFFLE_CLEANUP_CONF)) == (
        3,
        original_conf,
    )
