"""Spark session helpers.

The library works with any session. It does not depend on the session time zone, and it restores
any setting that it temporarily overrides.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys and skewed date partitions on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this timestamp type has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reuse generated code across job iterations and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("devpulse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


# For each overridden setting: the session's original value, followed by each active override.
_setting_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_setting_overrides_lock = Lock()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block.

    Blocks in different threads, such as streaming query threads, may overlap and exit in any order.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            _apply_override(spark, key, value)
            stack.callback(_release_override, spark, key, value)
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return using_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to each item in its own thread and return the results in input order.

    Intended for a few independent sequences of Spark jobs. An iterative fit leaves the cluster
    idle between steps, and concurrent jobs can use that capacity.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _apply_override(spark: SparkSession, key: str, value: str) -> None:
    with _setting_overrides_lock:
        current_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _setting_overrides.setdefault((spark, key), [current_value]).append(value)


def _release_override(spark: SparkSession, key: str, value: str) -> None:
    with _setting_overrides_lock:
        values = _setting_overrides.pop((spark, key))
        del values[values.index(value, 1)]
        if len(values) > 1:
            _setting_overrides[spark, key] = values
        if values[-1] is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, values[-1])
