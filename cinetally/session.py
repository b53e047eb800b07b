"""SparkSession creation and configuration helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings only affect performance; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when `spark-submit` sets it."""
    builder = SparkSession.builder.appName("cinetally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot size.

    Uses `spark.sql.shuffle.partitions` if set explicitly, and otherwise scales with the core count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(conf_key)))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that a small job does not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
