"""Spark session configuration and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: every job returns the same results without these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``SESSION_DEFAULTS``."""
    builder = SparkSession.builder.appName("starmill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> SparkSession:
    """Copy the config to a new session and apply ``settings``, where None unsets a key. ``spark`` is not modified."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if value is None:
            new_session.conf.unset(key)
        elif inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item concurrently, so that small Spark jobs do not queue behind large ones.

    All calls run to completion before the first error in item order is raised. The calls inherit
    the caller's context variables, job group and tags, so cancelling the caller cancels them.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
