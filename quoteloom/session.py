"""SparkSession builders and the configurable size limits used by operators."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.quoteloom.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.quoteloom.maxBroadcastRows"

# Performance tuning only: results do not depend on session settings, including the time zone. The
# jobs generate several hundred classes and run much faster when the codegen cache reuses them.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_INITIAL_PARTITIONS = 512
# Keep partitions small: bars decompress to many times their size, and a task buffers several sorts.
_BULK_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Per session: the number of active ``bulk_shuffles`` contexts and the config keys they set.
_bulk_blocks: dict[object, tuple[int, list[str]]] = {}
_bulk_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("quoteloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def local_session(cores: int | None = None, memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session with partitions and buffers sized for small datasets."""
    cores = cores or os.cpu_count() or 1
    settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session(f"local[{cores}]", settings)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for sorting a group in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a lookup table. Larger tables are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "200000"))


@contextmanager
def bulk_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tune for full-history actions: size tasks by bytes and clean up shuffle files after each.

    AQE coalesces small shuffle partitions but never splits them for a window, so the initial
    partition count is high. By default, Spark also keeps shuffle files until driver GC runs.
    Explicit session settings are preserved; those applied here are unset when the last context exits.
    """
    session = spark._jsparkSession
    with _bulk_lock:
        ref_count, applied_keys = _bulk_blocks.get(session, (0, []))
        if not ref_count:
            shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            initial_partitions = max(shuffle_partitions, _MIN_INITIAL_PARTITIONS)
            for key, value in {
                **_BULK_DEFAULTS,
                _INITIAL_PARTITIONS: str(initial_partitions),
            }.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    applied_keys.append(key)
        _bulk_blocks[session] = ref_count + 1, applied_keys
    try:
        yield
    finally:
        with _bulk_lock:
            ref_count, applied_keys = _bulk_blocks.pop(session)
            if ref_count > 1:
                _bulk_blocks[session] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all of them to finish.

    If several fail, raise the exception from the first one in argument order.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
