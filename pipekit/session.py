"""SparkSession and configuration helpers. ``build_session`` is optional; the library works with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# This logger emits a warning with a stack trace for every glob pattern, because no file has that literal name.
_MANIFEST_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"

Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        _MANIFEST_LOGGER, "ERROR"
    )
    return spark


def single_machine_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return settings tuned for running many short queries in local mode.

    A small page size speeds up memory allocation for short tasks, and generated code is cached for reuse.
    """
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
    }


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which caps the useful number of splits for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to make use of idle cores.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
