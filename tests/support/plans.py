"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_stdout_lock = Lock()


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def capture_write_plans(spark: SparkSession, monkeypatch, column: str) -> list[str]:
    """Capture the plans of subsequently written DataFrames containing ``column``, using the config at write time."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_spy(df: DataFrame):
        if column in df.columns:
            plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans
