"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives the loss of any executor.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablegate.sources.storage import Location, ManagedFolder

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")

_scoped_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablegate-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def resolve_output_folder(
    spark: SparkSession, label: str, output_path: str | None = None
) -> Location:
    """Return the location of ``output_path`` if given, or create an output folder under the checkpoint folder."""
    if output_path:
        return Location(spark, output_path)
    folder = get_checkpoint_folder(spark) / generate_unique_name(label)
    folder.make_folder()
    log.info("writing %s to %s", label, folder.uri)
    return folder.qualified()


def resolve_output_database(
    spark: SparkSession, label: str, database: str | None = None
) -> str:
    """Return ``database`` if given, or create an output database under the checkpoint folder."""
    if database:
        return database
    name = generate_unique_name(label)
    sql_args = {"name": name, "folder": resolve_output_folder(spark, label).uri}
    spark.sql("CREATE DATABASE IDENTIFIER(:name) LOCATION :folder", args=sql_args)
    return name


def materialize(rows: DataFrame, **write_options: object) -> DataFrame:
    """Compute ``rows`` once into a scratch table that is deleted when the application exits.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimiser
    accurate size statistics.
    """
    scratch_folder = ManagedFolder(
        get_checkpoint_folder(rows.sparkSession) / generate_unique_name("scratch")
    )
    if (scoped_folders := _scoped_scratch_folders.get()) is None:
        scratch_folder.remove_at_exit()
    else:
        scoped_folders.append(scratch_folder)
    return (scratch_folder / "rows").save(rows, **write_options)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Intended for long-running applications."""
    scoped_folders: list[ManagedFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_folder in scoped_folders:
            scratch_folder.remove()


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the broadcast join threshold."""
    return _within_broadcast_limit(rows, [rows._jdf.queryExecution().optimizedPlan()])


def is_small(rows: DataFrame) -> bool:
    """Check whether ``rows``, or each of its source tables, is within the broadcast join threshold."""
    leaf_plans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return _within_broadcast_limit(
        rows, map(leaf_plans.apply, range(leaf_plans.size()))
    ) or can_broadcast(rows)


def _within_broadcast_limit(rows: DataFrame, plans: Iterable[JavaObject]) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return all(int(str(plan.stats().sizeInBytes())) <= threshold for plan in plans)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if it is derived from large inputs, otherwise return it unchanged.

    Spark estimates an aggregate of a large table to be large too, and would shuffle the table to join
    it back. A materialized aggregate is computed only once, and is broadcast if it turns out to be small.
    """
    is_leaf_plan = rows._jdf.queryExecution().analyzed().children().isEmpty()
    return rows if is_leaf_plan or is_small(rows) else materialize(rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
