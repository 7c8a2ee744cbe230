"""Helpers for jobs that run several Spark actions."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_num_tasks(spark: SparkSession, rows: float) -> int:
    """Return a task count that uses all cores, with at most about ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, but narrow rows are many times larger in memory.
    """
    return max(ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    All actions finish before the first failure is raised. Results are returned in input order.
    """
    # Spark stores a query's id and settings in thread-local properties, so each needs its own copy.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def with_isolated_session(rows: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Rebind the DataFrame to a copy of its session, so ``settings`` affect no other queries."""
    parent_session = rows.sparkSession
    session = parent_session.newSession()
    view_name = f"handover_{uuid.uuid4().hex}"
    # Use the JVM conf: a builder can give a running session settings that ``conf.set`` rejects.
    jvm_conf = session._jsparkSession.sessionState().conf()
    for name, value in parent_session.conf.getAll.items():
        if session.conf.get(name, None) != value:
            jvm_conf.setConfString(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
