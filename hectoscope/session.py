"""Helpers for building a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hectoscope.settings import get_setting

T = TypeVar("T")

# None of these settings affect results, so jobs can run on any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report generates several hundred classes; the default cache size of 100 forces recompiles.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With per-session class loaders, generated code is compiled twice and class lookups are slow.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("hectoscope")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Actions inherit the caller's job group and scratch scope. Results are returned in input order.
    If one fails, pending actions are cancelled and its error is raised once running ones finish.
    """
    pool = ThreadPoolExecutor(int(get_setting(spark, "concurrentActions")))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
