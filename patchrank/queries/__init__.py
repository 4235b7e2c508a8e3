"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Queries that write output also take ``out_dir``, the warehouse
directory, which defaults to a new directory under ``spark.checkpoint.dir``. To keep results reproducible,
time-dependent queries take ``now`` instead of reading the system clock.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from patchrank.queries import (
    backtest,
    cves,
    examples,
    feeds,
    fleet,
    jobs,
    quality,
    streams,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return _discover_functions(jobs, fleet, backtest, streams, quality, cves, feeds)


def get_example_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries as ``(spark, data_dir)`` callables, using the example version where one exists."""
    return get_queries() | _discover_functions(examples)


def _discover_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
