"""Jobs that load catalog tables. Each takes a ``database`` and creates a new one if it is omitted.

A load appends to its table. For idempotent loads, use :class:`~tablegate.stores.loads.BatchLoader`.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_format, explode, lit, sequence

from tablegate.functions import rules
from tablegate.functions.specs import extract_partition_date
from tablegate.functions.status import SUCCESS, success_or_error, success_or_pending
from tablegate.functions.times import TimestampLike, timestamp_literal
from tablegate.operators.audit import DATASET_DAY_KEYS, audit_daily_data
from tablegate.operators.checks import evaluate_metric_change
from tablegate.operators.joins import spread_join
from tablegate.operators.ordering import get_first_n_distinct_rows
from tablegate.operators.verdicts import raise_for_status
from tablegate.sources.datasets import read_dated_measurements, read_table
from tablegate.sources.scripts import Statement, run_statements
from tablegate.sources.tables import (
    DeclaredTable,
    list_partitions,
    run_sql,
    save_query,
    save_table,
    scan_table,
)
from tablegate.sources.workspace import resolve_output_database, generate_unique_name

log = logging.getLogger(__name__)

REPLACE_ORDER_TOTALS = """
BEGIN
  DROP TABLE IF EXISTS IDENTIFIER(:totals);
  CREATE TABLE IDENTIFIER(:totals) (
    o_custkey BIGINT, o_orderstatus STRING, order_count BIGINT, total_price DOUBLE
  ) USING parquet;
END
"""
INSERT_ORDER_TOTALS_BY_NAME = """
INSERT INTO IDENTIFIER(:totals)
SELECT o_custkey, o_orderstatus, count(*), sum(o_totalprice)
FROM IDENTIFIER(:orders) WHERE o_orderstatus = :status GROUP BY o_custkey, o_orderstatus
"""
INSERT_ORDER_TOTALS_BY_POSITION = """
INSERT INTO IDENTIFIER(?)
SELECT o_custkey, o_orderstatus, count(*), sum(o_totalprice)
FROM IDENTIFIER(?) WHERE o_orderstatus = ? GROUP BY o_custkey, o_orderstatus
"""


def table_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the value and name of the first ``count`` rows in each dataset."""
    measurements = read_table(spark, data_dir, "measurements").select(
        "dataset", "row_id", "value", "name"
    )
    preview_df = get_first_n_distinct_rows(
        measurements, ["dataset"], "row_id", count, "row_no"
    )
    return preview_df.select("dataset", "row_no", "value", "name")


def warehouse_load_and_check(
    spark: SparkSession,
    data_dir: str,
    day: str = "2025-03-20",
    threshold: float = 1.5,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the measurements, copy them with a query, and run three data quality checks on the copy.

    Each dataset must be non-empty, its row count for ``day`` must match the source, and the ratio
    between that count and the previous day's must be within ``threshold``.
    """
    database = resolve_output_database(spark, "warehouse", database)
    source_df = read_table(spark, data_dir, "measurements")
    table = DeclaredTable(
        f"{database}.measurements",
        "dataset STRING, value BIGINT NOT NULL, name STRING, ds STRING",
    )
    table.replace(source_df)
    copy_df = save_query(
        spark,
        "SELECT * FROM IDENTIFIER(:t)",
        f"{table.name}_copy",
        {"t": table.name},
        "overwrite",
    )
    log.info(
        "first stored rows: %s",
        scan_table(copy_df, ["value", "name"], max_results=10).collect(),
    )

    day_count = count_if(col("ds") == day)
    prior_day_count = count_if(
        col("ds") == str(date.fromisoformat(day) - timedelta(days=1))
    )
    source_counts = source_df.groupBy("dataset").agg(
        count_if(~table.is_complete()).alias("rejected"), day_count.alias("expected")
    )
    target_counts = copy_df.groupBy("dataset").agg(
        F.count("*").alias("loaded"),
        day_count.alias("current_value"),
        prior_day_count.alias("baseline_value"),
    )
    counts = source_counts.join(target_counts, "dataset", "left").fillna(0)
    verdicts = evaluate_metric_change(
        counts, rules.max_over_min, threshold, ignore_zero=True
    ).select(
        "dataset",
        col("loaded").alias("loaded_rows"),
        col("rejected").alias("rejected_rows"),
        col("current_value").alias("day_rows"),
        col("baseline_value").alias("prior_rows"),
        "ratio",
        success_or_error(col("loaded") > 0).alias("count_status"),
        success_or_error(col("current_value") == col("expected")).alias("value_status"),
        col("status").alias("interval_status"),
    )
    return (
        raise_for_status(verdicts, ["count_status", "value_status", "interval_status"])
        if strict
        else verdicts
    )


def day_partitioned_load(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-03-01",
    last_day: str = "2025-03-31",
    database: str | None = None,
) -> DataFrame:
    """Load the measurements into a table partitioned by day, and report on each expected partition.

    Partitions outside the expected date range are also reported. Rows without a valid date go to the null partition.
    """
    table_name = (
        f"{resolve_output_database(spark, 'by_day', database)}.measurements_by_day"
    )
    table = DeclaredTable(
        table_name,
        "row_id BIGINT, dataset STRING, value BIGINT NOT NULL, ds DATE",
        ["ds"],
    )
    table.create(spark)
    if not spark.catalog.tableExists(table_name):
        raise RuntimeError(f"the catalog does not show the table {table_name}")
    table.replace(read_dated_measurements(spark, data_dir))

    date_range = sequence(
        lit(date.fromisoformat(first_day)), lit(date.fromisoformat(last_day))
    )
    expected_dates = spark.range(1, numPartitions=1).select(
        explode(date_range).alias("ds")
    )
    partitions = list_partitions(spark, table_name).select(
        extract_partition_date(col("spec")).alias("ds"), "spec"
    )
    combined_df = (
        spark.table(table_name)
        .unionByName(expected_dates, True)
        .unionByName(partitions, True)
    )
    return combined_df.groupBy(
        "ds", date_format("ds", "yyyyMMdd").alias("partition_name")
    ).agg(
        F.count("value").alias("row_count"),
        F.sum("value").alias("value_sum"),
        success_or_pending(F.count("spec") > 0).alias("status"),
    )


def required_columns_load_and_filter(
    spark: SparkSession,
    data_dir: str,
    name: str = "d'Ule",
    second_load_from: TimestampLike = "2025-03-15",
    database: str | None = None,
) -> DataFrame:
    """Append measurements with a non-null value and name in two batches, then filter the table by ``name``."""
    schema = (
        "row_id BIGINT, dataset STRING, value BIGINT NOT NULL, name STRING NOT NULL"
    )
    table = DeclaredTable(
        f"{resolve_output_database(spark, 'named', database)}.named_measurements",
        schema,
    )
    df = read_table(spark, data_dir, "measurements")
    is_first_batch = col("loaded_at") < timestamp_literal(second_load_from)
    rejected_count = sum(
        table.append(batch).rejected
        for batch in (df.where(is_first_batch), df.where(~is_first_batch))
    )
    if rejected_count:
        log.warning(
            "%d rows without a value or a name were kept out of %s",
            rejected_count,
            table.name,
        )
    return run_sql(
        spark,
        "SELECT * FROM IDENTIFIER(:table) WHERE name = :name",
        {"table": table.name, "name": name},
    )


def sql_script_table_rebuild(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild per-customer totals of finished and open orders with a four-statement SQL script."""
    totals_table = f"{resolve_output_database(spark, 'totals', database)}.order_totals"
    orders_view = generate_unique_name("orders")
    script = [
        Statement(REPLACE_ORDER_TOTALS, {"totals": totals_table}),
        Statement(
            INSERT_ORDER_TOTALS_BY_NAME,
            {"totals": totals_table, "orders": orders_view, "status": "F"},
        ),
        Statement(INSERT_ORDER_TOTALS_BY_POSITION, [totals_table, orders_view, "O"]),
        Statement("SELECT * FROM IDENTIFIER(:totals)", {"totals": totals_table}),
    ]
    read_table(spark, data_dir, "orders").createTempView(orders_view)
    try:
        return run_statements(spark, script, statement_count=4)
    finally:
        spark.catalog.dropTempView(orders_view)


def audit_then_publish(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 1.5,
    database: str | None = None,
) -> DataFrame:
    """Audit each dataset and day, publish passing rows partitioned by day, and quarantine the rest.

    The audit completes before any row is written. Both tables are overwritten, so reruns are
    idempotent.
    """
    database = resolve_output_database(spark, "audited", database)
    measurements = read_dated_measurements(spark, data_dir)
    verdicts = audit_daily_data(measurements, threshold)
    audited_df = spread_join(measurements, verdicts, DATASET_DAY_KEYS, nulls_match=True)
    passed_audit = col("status") == SUCCESS
    save_table(
        audited_df.where(~passed_audit).select(*measurements.columns, "reason"),
        f"{database}.quarantine",
        "overwrite",
    )
    published_df = save_table(
        audited_df.where(passed_audit).select(*measurements.columns),
        f"{database}.published",
        "overwrite",
        ["ds"],
    )

    counts = published_df.groupBy(*DATASET_DAY_KEYS).agg(
        F.count("*").alias("published_rows")
    )
    return spread_join(
        verdicts, counts, DATASET_DAY_KEYS, "left", nulls_match=True
    ).fillna({"published_rows": 0})
