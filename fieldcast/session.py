"""Spark session setup and library-specific configuration."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.fieldcast.taskRows"
DEFAULT_TASK_ROWS = 100_000
PARTITION_ROWS_SETTING = "spark.fieldcast.partitionRows"
DEFAULT_PARTITION_ROWS = 250_000
MAX_CONCURRENT_JOBS = 8

# Performance tuning defaults. For rows as wide as the feature table, whole-stage codegen emits code too large
# for the JVM to JIT-compile, which runs several times slower than the per-operator code used above `maxFields`.
PERFORMANCE_SETTINGS = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "fieldcast",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session; `settings` extends or overrides the library defaults.

    `PERFORMANCE_SETTINGS` affect speed only and are applied only where the cluster configuration leaves them unset.
    """
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in PERFORMANCE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. They must not affect results."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task processes from one group; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_target_partition_rows(spark: SparkSession) -> int:
    """Return the target row count per partition when a task sorts many small groups together."""
    return int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently to reduce executor idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
