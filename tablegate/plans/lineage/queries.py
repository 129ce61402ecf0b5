"""Jobs that derive table lineage from the metadata documents of completed warehouse jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from tablegate.operators import lineage
from tablegate.sources.datasets import read_table
from tablegate.sources.staging import JsonStage
from tablegate.sources.workspace import resolve_output_folder


def lineage_events_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON lineage event per job to a folder and read the events back."""
    events = lineage.build_job_events(read_table(spark, data_dir, "query_jobs"))
    stage = JsonStage(resolve_output_folder(spark, "lineage_events", output))
    exported_events = stage.read(stage.write(events), events.schema)
    return exported_events.withColumn("inputs", array_join("inputs", ",")).drop(
        "fetched_at"
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's input and output tables."""
    return lineage.get_table_edges(read_table(spark, data_dir, "query_jobs"))


def lineage_with_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each job's input and output tables with their ordered column lists from the catalog."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    return lineage.get_edges_with_schemas(
        read_table(spark, data_dir, "query_jobs"), catalog
    )


def lineage_from_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job's SQL text for tables missing from its metadata, for both warehouse services."""

    def extract_edges(table: str) -> DataFrame:
        jobs = read_table(spark, data_dir, table).withColumn(
            "job_id", col("job_id").cast("string")
        )
        return lineage.extract_edges_from_sql(jobs).withColumn("job_table", lit(table))

    return extract_edges("query_jobs").union(extract_edges("sql_jobs"))


def job_usage_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate job count, failure count, bytes billed and rows written per warehouse dataset."""
    return lineage.aggregate_usage_by_dataset(read_table(spark, data_dir, "query_jobs"))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is stale, meaning an input was rewritten after the table was last built."""
    return lineage.stale_tables(read_table(spark, data_dir, "query_jobs"))


def lineage_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tables transitively downstream of a failed job, each with its nearest upstream failure."""
    return lineage.find_impacted_tables(read_table(spark, data_dir, "query_jobs"))


def lineage_root_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each derived table back to all the root source tables it depends on."""
    return lineage.find_root_sources(read_table(spark, data_dir, "query_jobs"))
