"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even when an aggregation on the join key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading ICU case mappings takes seconds, and addresses are ASCII.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site per column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "chainloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect speed but not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
