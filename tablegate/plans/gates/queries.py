"""Jobs that evaluate gates. A gate is a run waiting to start, and its watches are its preconditions."""

from dataclasses import fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablegate.functions.times import TimestampLike
from tablegate.operators.freshness import check_updated_after
from tablegate.operators.joins import spread_join
from tablegate.operators.partitions import tables_present
from tablegate.operators.presence import keys_present
from tablegate.operators.upstream import get_upstream_status
from tablegate.operators.verdicts import aggregate_gate_status, raise_for_status
from tablegate.operators.watches import Facts
from tablegate.sources.datasets import read_table, read_watches
from tablegate.sources.workspace import resolve_output_folder
from tablegate.stores.verdicts import VerdictStore


def evaluate_all_watches(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2025-03-31",
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate and evaluate watches of every kind, apply timeouts, and return all current verdicts.

    Verdicts are persisted in ``output``. A rerun with the same folder and a later ``as_of`` is
    incremental: it evaluates only new or pending watches.
    """
    facts = Facts(
        **{
            field.name: read_table(spark, data_dir, field.name)
            for field in fields(Facts)
        }
    )
    store = VerdictStore(resolve_output_folder(spark, "verdicts", output))
    store.evaluate(read_table(spark, data_dir, "watches"), facts, as_of)
    return raise_for_status(store.read()) if strict else store.read()


def gate_release_status(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2025-03-31",
    output: str | None = None,
) -> DataFrame:
    """Return each gate's status across all watch kinds, with the blocking watch and reason, if any."""
    verdicts = evaluate_all_watches(spark, data_dir, as_of, output)
    blockers = verdicts.select(
        *(
            col(name).alias(f"blocking_{name}")
            for name in ("watch_id", "kind", "reason")
        )
    )
    return spread_join(
        aggregate_gate_status(verdicts), blockers, ["blocking_watch_id"], "left"
    )


def upstream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched upstream task succeeded on every required date."""
    watches = read_watches(spark, data_dir, "upstream_task")
    return get_upstream_status(
        watches, read_table(spark, data_dir, "task_runs"), whole_run=False
    ).drop("ready_at")


def upstream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watched workflow had a successful run on every required date."""
    watches = read_watches(spark, data_dir, "upstream_run")
    return get_upstream_status(
        watches, read_table(spark, data_dir, "task_runs"), whole_run=True
    ).drop("ready_at")


def upstream_dependency_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check whether all of each gate's upstream tasks and workflow runs succeeded."""
    watches = read_watches(spark, data_dir, "upstream_task", "upstream_run")
    verdicts = get_upstream_status(
        watches, read_table(spark, data_dir, "task_runs"), col("kind") == "upstream_run"
    )
    gates = aggregate_gate_status(verdicts.join(watches, "watch_id")).drop(
        "success_count", "blocking_watch_id"
    )
    return raise_for_status(gates) if strict else gates


def gate_inputs_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each gate's table existence, file existence and freshness checks, and report the blocking watch."""
    object_versions = read_table(spark, data_dir, "store_objects")
    verdict_dfs = [
        tables_present(
            read_watches(spark, data_dir, "table"),
            read_table(spark, data_dir, "catalog_columns"),
        ),
        keys_present(read_watches(spark, data_dir, "keys"), object_versions),
        check_updated_after(read_watches(spark, data_dir, "updated"), object_versions),
    ]
    verdicts = reduce(
        DataFrame.union, (df.select("watch_id", "status") for df in verdict_dfs)
    )
    gates = aggregate_gate_status(
        verdicts.join(
            read_watches(spark, data_dir, "table", "keys", "updated"), "watch_id"
        )
    )
    return gates.drop("pending_count", "error_count")
