"""Jobs that stage, store, look up and decode results. Jobs that write data take an ``output`` folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablegate.functions.times import TimestampLike, timestamp_literal, to_utc_date
from tablegate.functions.uris import ResultLocation
from tablegate.operators import pages, results
from tablegate.sources.datasets import SCHEMAS, read_table
from tablegate.sources.staging import JsonStage, TableStage
from tablegate.sources.workspace import resolve_output_folder
from tablegate.stores.results import ResultStore, ValueStage

RESULT_SCHEMA = "ds date, name string, value bigint, share double, is_full boolean"


def stage_tables_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the measurements as one Parquet table per daily run, keyed by load date, and read them back."""
    measurements = read_table(spark, data_dir, "measurements")
    stage = TableStage(resolve_output_folder(spark, "staged_tables", output))
    addresses = stage.write_runs(
        measurements,
        "intake",
        "extract",
        to_utc_date(col("loaded_at")).cast("string"),
        "rows",
    )
    return (
        stage.read_many(addresses)
        if addresses
        else measurements.select(lit("").alias("address"), "*")
    )


def stage_values_json_gzip(
    spark: SparkSession, data_dir: str, gzip: bool = True, output: str | None = None
) -> DataFrame:
    """Stage the task results as compressed JSON under a new key, and read them back by that key."""
    stage = JsonStage(resolve_output_folder(spark, "staged_values", output))
    key = stage.write(read_table(spark, data_dir, "task_results"), gzip)
    return stage.read(key, SCHEMAS["task_results"])


def result_store_merge(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    second_merge_from: TimestampLike = "2025-03-15",
    output: str | None = None,
) -> DataFrame:
    """Upsert task results into a result store in two batches split by write time, and read all keys back."""
    task_results = read_table(spark, data_dir, "task_results")
    is_first_batch = col("written_at") < timestamp_literal(second_merge_from)
    store = ResultStore(resolve_output_folder(spark, "result_store", output), limit)
    store.merge(task_results.where(is_first_batch))
    store.merge(task_results.where(~is_first_batch))
    return store.read().drop("written_at")


def route_result_payloads(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    host: str = "local.example",
    table: str = "DB.APP.RESULTS",
    stage: str = "DB.APP.FILES",
    output: str | None = None,
) -> DataFrame:
    """Store values under ``limit`` bytes inline in a table, offload the rest to a stage, and assign each a URI."""
    location = ResultLocation(host, table, stage)
    output_dir = resolve_output_folder(spark, "routed_results", output)
    tiered_df = results.with_storage_tier(
        read_table(spark, data_dir, "task_results"), limit
    )
    inline_df = ValueStage(output_dir / stage).offload(tiered_df).distinct()
    saved_df = (output_dir / table).save(
        inline_df.withColumn("uri", location.uri(col("tier")))
    )
    return saved_df.select("write_id", "value_bytes", "tier", "uri")


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each task's input URI to the latest result value written for it."""
    task_runs = read_table(spark, data_dir, "task_runs")
    task_results = read_table(spark, data_dir, "task_results")
    return results.lookup_results(task_runs, task_results)


def decode_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON result pages of warehouse queries into typed cells."""
    return pages.decode_cells(read_table(spark, data_dir, "query_jobs"))


def typed_result_rows(
    spark: SparkSession, data_dir: str, schema: str = RESULT_SCHEMA
) -> DataFrame:
    """Decode all query result pages into one DataFrame with the given schema, matching columns by name."""
    return pages.decode_rows(read_table(spark, data_dir, "query_jobs"), schema)
