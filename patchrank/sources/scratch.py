"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from patchrank.sources.folders import ManagedFolder

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without and get a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="patchrank-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    scope = _scope.get()
    return f"{scope.path if scope else get_scratch_root(spark).rstrip('/')}/patchrank-{uuid4().hex}"


def materialize(df: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage. Parquet also enables column pruning and gives the planner accurate
    size statistics. Small row groups let many tasks read a single task's output in parallel.
    """
    path = new_scratch_path(df.sparkSession)
    write_options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. DataFrames that read them must not be used afterwards."""
    folder = ManagedFolder(spark, get_scratch_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()
