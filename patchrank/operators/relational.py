"""General-purpose DataFrame operators: deduplication, upserts and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc_nulls_last, expr, xxhash64

from patchrank.sources.scratch import materialize


def compute_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated only once.

    Predicate pushdown through a projection copies the column's expression into the filter, which would parse every
    document again. Wrapping the expressions in a generator blocks that pushdown.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def nth_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the n-th row for each key, ordered by ``order_by``.

    Spark plans this as a window group limit: each task keeps only its top ``n`` rows per key before the shuffle, so
    a heavily duplicated key never overloads a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).where(f"_place = {n}").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` descending with nulls last."""
    return nth_per_key(rows, keys, [desc_nulls_last(column) for column in version_cols])


def look_up(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a summary that has few rows per key.

    Spark's skew join optimization applies only if both sides come directly from a shuffle and no later step relies
    on the join's partitioning. Aggregating the summary by the join key just beforehand disables it, as does a
    downstream step on that key. Adding the key's hash to the join keys gives the join its own partitioning, and
    costs nothing when the summary is small enough to broadcast.
    """
    rows, summary = (
        df.withColumn("_key_hash", xxhash64(*keys)) for df in (rows, summary)
    )
    return rows.join(summary, [*keys, "_key_hash"], how).drop("_key_hash")


def hash_join(
    rows: DataFrame, summary: DataFrame, key: str, task_rows: int = 2**17
) -> DataFrame:
    """Hash-join a large DataFrame to a narrow summary that has one row per key, avoiding a sort.

    Spark's default sort-merge join is slowest for keys that share their first eight bytes, as CVE IDs do. The summary
    is counted and split into partitions of up to about ``task_rows`` rows, or broadcast if it fits in one.
    """
    min_partitions = -(-summary.count() // task_rows)
    if min_partitions < 2:
        return rows.join(broadcast(summary), key)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows, summary = (
        df.repartition(-(-min_partitions // parallelism) * parallelism, key)
        for df in (rows, summary)
    )
    return rows.join(summary.hint("shuffle_hash"), key)


def find_skewed_keys(rows: DataFrame, key: str, max_rows: int) -> DataFrame | None:
    """Return the keys that have more than ``max_rows`` rows, or ``None`` if there are none."""
    skewed_keys = rows.groupBy(key).count().where(f"count > {max_rows}").select(key)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` by whether their key appears in ``keys``."""
    return look_up(rows, keys, keys.columns, "left_semi"), look_up(
        rows, keys, keys.columns, "left_anti"
    )


def upsert_by_version(
    target: DataFrame, source: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Insert new keys and update existing ones if the source version is equal or newer. Keys must be unique per side.

    The anti joins need only keys and versions from the other side, so a small source avoids shuffling the target.
    """
    version_expr = f"struct({', '.join(version_cols)})"

    def drop_stale(rows: DataFrame, other: DataFrame, operator: str) -> DataFrame:
        other = other.selectExpr(f"{key} AS _rival_key", f"{version_expr} AS _rival")
        return rows.join(
            other,
            expr(f"_rival_key = {key} AND _rival {operator} {version_expr}"),
            "left_anti",
        )

    return drop_stale(target, source, ">=").unionByName(
        drop_stale(source.select(target.columns), target, ">")
    )


def replace_groups(
    target: DataFrame, source: DataFrame, group_keys: DataFrame
) -> DataFrame:
    """Delete target rows matching ``group_keys`` and insert the source rows. Groups with no source rows are removed."""
    return (
        target.join(group_keys, group_keys.columns, "left_anti")
        .unionByName(source)
        .select(source.columns)
    )
