"""Table lineage, usage and impact analysis derived from warehouse job metadata.

``jobs`` has a ``job_id``, its JSON ``document`` and ``fetched_at``. Rows with the same id are duplicates.
Documents are parsed before any shuffle, so only the few extracted fields are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    upper,
    when,
)

from tablegate.functions import sql_text
from tablegate.functions.documents import parse_json_object
from tablegate.functions.status import (
    ERROR,
    SUCCESS,
    success_or_error,
    success_or_pending,
)
from tablegate.functions.values import entries, prevent_inlining, coalesce_zero
from tablegate.operators.graph import compute_shortest_paths
from tablegate.operators.joins import spread_join
from tablegate.operators.ordering import get_latest_rows
from tablegate.sources.workspace import materialize

UNREADABLE = "unreadable"

_TABLE_REF_SCHEMA = "struct<projectId: string, datasetId: string, tableId: string>"
DOCUMENT_SCHEMA = f"""struct<
    jobReference: struct<projectId: string>,
    status: struct<errorResult: variant>,
    configuration: struct<query: struct<
        query: string, defaultDataset: struct<datasetId: string>, destinationTable: {_TABLE_REF_SCHEMA}
    >>,
    statistics: struct<query: struct<
        totalBytesBilled: variant, numDmlAffectedRows: variant, referencedTables: array<{_TABLE_REF_SCHEMA}>
    >>
>"""
_SOURCE_TABLES_FIELD = "doc.statistics.query.referencedTables"
_DESTINATION_TABLE_FIELD = "doc.configuration.query.destinationTable"


def build_job_events(jobs: DataFrame) -> DataFrame:
    """Return one event per job with its status, sorted ``inputs``, ``output``, usage and error message.

    Tables are named ``project.dataset.table``; references with a missing part are ignored. A document
    that is not a JSON object gets the status ``unreadable`` and nulls in the other extracted fields.
    """
    return _extract_events(jobs).drop("project_id", "dataset_id").distinct()


def get_table_edges(jobs: DataFrame) -> DataFrame:
    """Return one lineage edge for each table a job read (``input``) or wrote (``output``)."""
    return (
        _extract_table_references(jobs)
        .select("job_id", "direction", "table_name")
        .distinct()
    )


def get_edges_with_schemas(jobs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return :func:`get_table_edges` with each table's ordered ``name:type`` list from the catalog's ``columns``.

    The join key is the upper-cased dataset and table name. Tables missing from the catalog get a null list.
    """
    join_keys = ["table_schema", "catalog_name"]
    catalog_key = struct(
        upper("table.datasetId").alias(join_keys[0]),
        upper("table.tableId").alias(join_keys[1]),
    )
    edge_keys = ["job_id", "direction", "table_name"]
    edges = (
        _extract_table_references(jobs)
        .groupBy(*edge_keys)
        .agg(F.min(catalog_key).alias("names"))
        .select(*edge_keys, "names.*")
    )

    column_entry = concat_ws(
        ":", "column_name", coalesce("data_type", lit("UNKNOWN"))
    ).alias("entry")
    # collect_list is safe here: the list is the output itself and is bounded by one table's column count.
    sorted_columns = sort_array(
        collect_list(struct("ordinal_position", "column_name", column_entry))
    )
    schemas = columns.groupBy(
        "table_schema", col("table_name").alias("catalog_name")
    ).agg(
        count("*").alias("column_count"),
        array_join(sorted_columns["entry"], ",").alias("column_list"),
    )
    joined = spread_join(edges, schemas, join_keys, "left")
    return joined.select(
        *edge_keys, coalesce_zero("column_count").alias("column_count"), "column_list"
    )


def extract_edges_from_sql(jobs: DataFrame) -> DataFrame:
    """Parse lineage edges from each job's SQL text, for the directions missing from its document.

    The result has the same schema as :func:`get_table_edges` and complements it. Partial table names are
    qualified with the job's project and default dataset. Truncated or unsupported statements yield no
    tables: the job gets a row with the direction ``unreadable`` instead, as it does if it has no SQL.
    """
    query = col("doc.configuration.query")
    scopes = col("scopes")
    missing_flags = {
        "lacks_inputs": size(_input_tables()) == 0,
        "lacks_output": _output_table().isNull(),
    }
    defaults = {
        "project": col("doc.jobReference.projectId"),
        "dataset": query["defaultDataset"]["datasetId"],
    }
    statements = (
        _parse_documents(jobs)
        .withColumns({**missing_flags, **defaults})
        .where("lacks_inputs OR lacks_output")
        .select(
            "job_id",
            *missing_flags,
            *defaults,
            explode_outer(sql_text.split_statements(query["query"])).alias("sql"),
        )
        .withColumn("scopes", prevent_inlining(sql_text.scopes(col("sql"))))
    )
    tables_by_direction = create_map(
        lit("input"),
        when(col("lacks_inputs"), sql_text.extract_source_tables(scopes)),
        lit("output"),
        when(
            col("lacks_output"),
            array_compact(array(sql_text.extract_target_table(scopes))),
        ),
    )
    unreadable_marker = create_map(lit(UNREADABLE), array(lit(None).cast("string")))
    exploded = explode(
        when(sql_text.is_parseable(scopes), tables_by_direction).otherwise(
            unreadable_marker
        )
    ).alias("direction", "names")
    references = statements.select("job_id", *defaults, exploded).withColumn(
        "name", explode("names")
    )
    table_name = sql_text.qualify_table_name(
        col("name"), col("project"), col("dataset")
    ).alias("table_name")
    return references.select("job_id", "direction", table_name).distinct()


def aggregate_usage_by_dataset(jobs: DataFrame) -> DataFrame:
    """Total the jobs, failures, billed bytes and rows written per destination dataset (null if there is none)."""
    dataset_keys = ["project_id", "dataset_id"]
    usage_cols = ["billed_bytes", "rows_written"]
    readable_events = _extract_events(jobs).where(col("status") != UNREADABLE)
    return (
        readable_events.select("job_id", "status", *dataset_keys, *usage_cols)
        .distinct()
        .groupBy(*dataset_keys)
        .agg(
            count("*").alias("job_count"),
            count_if(col("status") == ERROR).alias("failed_count"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in usage_cols),
        )
    )


def stale_tables(jobs: DataFrame) -> DataFrame:
    """Return each table's latest successful build and the number of its inputs rebuilt since then."""
    builds = _extract_events(jobs).where(
        (col("status") == SUCCESS) & col("output").isNotNull()
    )
    builds = builds.select(
        col("output").alias("table_name"),
        "job_id",
        col("fetched_at").alias("built_at"),
        array_remove("inputs", col("output")).alias("inputs"),
    )
    latest_builds = materialize(
        get_latest_rows(builds, ["table_name"], ["built_at", "job_id"])
    )
    inputs = latest_builds.select(
        "table_name", "job_id", "built_at", explode_outer("inputs").alias("input")
    )
    input_builds = latest_builds.select(
        col("table_name").alias("input"), col("built_at").alias("input_built_at")
    )
    newer_count = count_if(col("input_built_at") > col("built_at"))
    return (
        spread_join(inputs, input_builds, ["input"], "left")
        .groupBy("table_name", "job_id", "built_at")
        .agg(
            count("input").alias("input_count"),
            newer_count.alias("newer_count"),
            success_or_pending(newer_count == 0).alias("status"),
        )
    )


def find_impacted_tables(jobs: DataFrame) -> DataFrame:
    """Return the outputs of failed jobs and all downstream tables, each with its nearest failed table."""
    dependencies = _get_table_dependencies(jobs)
    failed_tables = dependencies.where("failed").select("target")
    paths = compute_shortest_paths(
        dependencies.drop("failed").dropna(), failed_tables, nearest_only=True
    )
    return paths.select(
        col("node").alias("table_name"), "hops", col("origin").alias("failed_table")
    )


def find_root_sources(jobs: DataFrame) -> DataFrame:
    """Pair each built table with its root sources: direct or transitive inputs with no upstream of their own."""
    edges = _get_table_dependencies(jobs).drop("failed").dropna()
    endpoints = edges.select(explode(array("source", "target")).alias("node"), "target")
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("node") == col("target")).alias("is_fed")
    )
    paths = compute_shortest_paths(
        edges, nodes.where(~col("is_fed")).select("node")
    ).where(col("hops") > 0)
    return paths.select(
        col("node").alias("table_name"), col("origin").alias("source_table"), "hops"
    )


def _get_table_dependencies(jobs: DataFrame) -> DataFrame:
    """Return table-to-table edges, flagged if any of their jobs failed. ``source`` is null for jobs without inputs."""
    write_events = _extract_events(jobs).where(col("output").isNotNull())
    with_sources = write_events.withColumn(
        "source", explode_outer(array_remove("inputs", col("output")))
    )
    by_edge = with_sources.groupBy("source", col("output").alias("target"))
    return materialize(by_edge.agg(bool_or(col("status") == ERROR).alias("failed")))


def _parse_documents(jobs: DataFrame) -> DataFrame:
    document = prevent_inlining(parse_json_object(col("document"), DOCUMENT_SCHEMA))
    return jobs.select("job_id", "fetched_at", document.alias("doc"))


def _extract_events(jobs: DataFrame) -> DataFrame:
    def parse_count(field_name: str) -> Column:
        value = col(f"doc.statistics.query.{field_name}")
        # Check the variant type first: casting 1.0 to a string drops the fraction, so it would pass as an integer.
        text = when(
            schema_of_variant(value).isin("STRING", "BIGINT"), value.try_cast("string")
        )
        return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long"))

    is_readable = col("doc").isNotNull()
    error = col("doc.status.errorResult")
    succeeded = error.isNull() | is_variant_null(error)
    return _parse_documents(jobs).select(
        "job_id",
        "fetched_at",
        when(is_readable, success_or_error(succeeded))
        .otherwise(UNREADABLE)
        .alias("status"),
        when(is_readable, sort_array(_input_tables())).alias("inputs"),
        _output_table().alias("output"),
        col(_DESTINATION_TABLE_FIELD)["projectId"].alias("project_id"),
        col(_DESTINATION_TABLE_FIELD)["datasetId"].alias("dataset_id"),
        parse_count("totalBytesBilled").alias("billed_bytes"),
        parse_count("numDmlAffectedRows").alias("rows_written"),
        try_variant_get(error, "$.message", "string").alias("error_message"),
    )


def _extract_table_references(jobs: DataFrame) -> DataFrame:
    tables_by_direction = create_map(
        lit("input"),
        col(_SOURCE_TABLES_FIELD),
        lit("output"),
        array(_DESTINATION_TABLE_FIELD),
    )
    return (
        _parse_documents(jobs)
        .select("job_id", explode(tables_by_direction).alias("direction", "tables"))
        .select("job_id", "direction", explode("tables").alias("table"))
        .withColumn("table_name", _table_name(col("table")))
        .where(col("table_name").isNotNull())
    )


def _table_name(table: Column) -> Column:
    return concat(
        table["projectId"], lit("."), table["datasetId"], lit("."), table["tableId"]
    )


def _input_tables() -> Column:
    return entries(transform(_SOURCE_TABLES_FIELD, _table_name))


def _output_table() -> Column:
    return _table_name(col(_DESTINATION_TABLE_FIELD))
