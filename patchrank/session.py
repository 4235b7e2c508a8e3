"""Spark session setup, broadcast join tuning and concurrent job submission."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let joins reuse the sort order of bucketed tables.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # A build needs far more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, even a table of a few megabytes benefits from being split across several tasks.
_LOCAL_MODE_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.hadoop.parquet.block.row.count.limit": "65536",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# The actual data size may exceed the planner's file-based estimate by this factor.
_ESTIMATE_MARGIN = 64
_thresholds_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_thresholds: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Tuning does not affect results, so any other session works too."""
    defaults = _DEFAULTS | (
        _LOCAL_MODE_CONF if (master or "").startswith("local") else {}
    )
    builder = SparkSession.builder.appName("patchrank").config(
        map=defaults | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Choose broadcast joins from AQE runtime statistics within this context, up to the session's own threshold.

    By default, Spark estimates size from the Parquet files and assumes that exploding rows does not increase it. A
    highly compressed table can then be broadcast and exhaust driver memory. In this context, a static estimate only
    triggers a broadcast if it is far below the threshold. Broadcast hints are unaffected. The settings apply to the
    whole session and are restored when the last active context across all threads exits.
    """
    with _thresholds_lock:
        if not _active_context_counts[spark]:
            original_conf = _original_thresholds[spark] = {
                key: spark.conf.get(key, None)
                for key in (_BROADCAST_THRESHOLD_KEY, _AQE_BROADCAST_THRESHOLD_KEY)
            }
            threshold = _parse_byte_size(spark.conf.get(_BROADCAST_THRESHOLD_KEY))
            spark.conf.set(
                _AQE_BROADCAST_THRESHOLD_KEY,
                original_conf[_AQE_BROADCAST_THRESHOLD_KEY] or str(threshold),
            )
            spark.conf.set(_BROADCAST_THRESHOLD_KEY, str(threshold // _ESTIMATE_MARGIN))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _thresholds_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for key, value in _original_thresholds.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``10MB``, ``256k`` or ``-1``, to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    All actions run to completion before the first failure is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
