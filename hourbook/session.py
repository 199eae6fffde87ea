"""Helpers for building and configuring the Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The library never uses broadcast hints on tables that can grow. Join strategy and skew handling
# are left to adaptive query execution (AQE), which uses runtime statistics.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At the default minimum partition size (1 MB), compressed JSON takes seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job overflows the default codegen cache, and loops reuse all their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no artifacts, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "hourbook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_CONF`, extended or overridden by `conf`."""
    merged_conf = {**SESSION_CONF, **(conf or {})}
    return SparkSession.builder.appName(name).config(map=merged_conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently in the caller's job group and return their results.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
