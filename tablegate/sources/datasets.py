"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.functions.times import parse_iso_date

SCHEMAS = {
    "watches": """
        watch_id bigint, gate_id bigint, kind string, created_at timestamp, timeout_s int,
        scope string, subject string, targets array<string>, pattern string, is_recursive boolean,
        cutoff timestamp, period_s int, min_objects int, allow_delete boolean,
        previous_keys array<string>, clause string, logical_dates array<timestamp>, delta_s int,
        allowed_states array<string>, failed_states array<string>, max_tries int, check_day date,
        pass_value string, tolerance double, threshold double, days_back int, ignore_zero boolean
    """,
    "store_objects": """
        version_id bigint, bucket string, object_key string, size bigint, etag string,
        modified_at timestamp, seen_at timestamp
    """,
    "listing_polls": "watch_id bigint, polled_at timestamp, object_key string",
    "table_partitions": """
        partition_id bigint, table_schema string, table_name string, spec string, location string,
        created_at timestamp
    """,
    "catalog_columns": """
        table_schema string, table_name string, column_name string, ordinal_position int,
        data_type string
    """,
    "task_runs": """
        entry_id bigint, dag_id string, task_id string, run_id string, map_index int,
        logical_date timestamp, state string, updated_at timestamp, input_uri string
    """,
    "task_results": """
        write_id bigint, dag_id string, task_id string, run_id string, map_index int,
        result_key string, value_json string, written_at timestamp
    """,
    "job_polls": """
        poll_id bigint, service string, job_name string, polled_at timestamp, state string,
        message string, tasks array<struct<task_key: string, result_state: string, error: string>>,
        batch_id bigint, batch_position int
    """,
    "log_events": """
        event_id bigint, log_group string, log_stream string, ts_ms bigint, message string,
        ingested_at timestamp
    """,
    "query_jobs": "job_id string, fetched_at timestamp, document string, result_pages array<string>",
    "sql_jobs": "job_id bigint, fetched_at timestamp, document string",
    "measurements": """
        row_id bigint, dataset string, value bigint, name string, ds string, loaded_at timestamp
    """,
    "landing_lines": "line_id bigint, feed string, file_path string, line_no int, line string",
}

# Schemas for parsing the raw lines of each feed.
FEED_SCHEMAS = {
    "postal": "record_number int, country string, city string, zipcode int, state string",
    "train": "label int, f1 double, f2 double, f3 double, f4 double",
    "score": "f1 double, f2 double, f3 double, f4 double",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def read_watches(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read the watches of the given kinds."""
    return read_table(spark, data_dir, "watches").where(col("kind").isin(*kinds))


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's raw lines from the landing table."""
    return read_table(spark, data_dir, "landing_lines").where(col("feed") == feed)


def read_dated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the measurements with ``ds`` parsed as a date (null if invalid) and its raw value in ``ds_text``."""
    raw_ds = col("ds")
    return read_table(spark, data_dir, "measurements").withColumns(
        {"ds": parse_iso_date(raw_ds), "ds_text": raw_ds}
    )
