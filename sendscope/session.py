"""SparkSession setup and tuning. Every job also runs on an externally created session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Avoid sorting in the sends-to-leads join: use a shuffled hash join when lead partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # With thousands of partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The stored log is partitioned by day, and each partition is too small for its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Multi-step and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of the active `unless_configured` overrides, by session and config key.
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def get_session(
    app_name: str = "sendscope",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting is used."""
    options = {**SESSION_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName(app_name).config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session.

    If contexts overlap across threads, the first value set applies until the last context exits.
    """
    with _settings_lock:
        unset = [key for key in defaults if spark.conf.get(key, None) is None]
        applied = [
            key
            for key in defaults
            if key in unset or _active_override_counts[spark, key]
        ]
        for key in unset:
            spark.conf.set(key, defaults[key])
        _active_override_counts.update((spark, key) for key in applied)
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied:
                _active_override_counts[spark, key] -= 1
                if not _active_override_counts[spark, key]:
                    del _active_override_counts[spark, key]
                    spark.conf.unset(key)


def sortable_split_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Parquet split size so that each task can sort its rows in memory.

    A low file open cost packs more small files into each split, so rewriting compacts them.
    """
    conf = {
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.openCostInBytes": "512k",
    }
    return unless_configured(spark, conf)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete shuffle files after each action instead of waiting for GC."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return unless_configured(spark, {cleanup_key: "true"})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
