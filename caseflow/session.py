"""SparkSession helpers and recommended settings. The jobs also run on any other session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JIT skips larger methods, and interpreting them is several times slower than disabling whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh compiles several hundred generated classes and reuses them across extracts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These jobs add no JVM code, and a per-session class loader would force every stream to recompile its classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("caseflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temporary views and functions.

    Unlike a plain ``newSession`` call, this keeps ``spark`` as the active session.
    """
    isolated_session = spark.newSession()
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return isolated_session


def run_concurrently(
    spark: SparkSession, main_fn: Callable[[], Any], *background_fns: Callable[[], Any]
) -> list[Any]:
    """Run independent callables concurrently and return their results in argument order.

    ``background_fns`` plan and run their queries in a thread pool while ``main_fn`` waits for its own jobs. They
    inherit the caller's job group, so they are cancelled with it. They must be read-only and must not change settings.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in background_fns
        ]
        return [main_fn(), *(future.result() for future in futures)]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
