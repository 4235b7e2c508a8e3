"""Merge-on-read tables updated by key: a bucketed, sorted base table plus the increments written since.

On read, only the increments are shuffled, to match the base table's buckets. The base is never shuffled, either for the
merge or for a later join or aggregation on its key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from patchrank.functions.expressions import sql_literal
from patchrank.operators.relational import (
    latest_per_key,
    look_up,
    upsert_by_version,
    replace_groups,
    union_all,
)

_NUMBER, _CLEARS = "increment_no", "clears_key"


class KeyedTableSpec(NamedTuple):
    """The merge key, version columns and bucket count of a keyed table.

    With ``versions``, each key has one row, which an equal or newer version replaces. Otherwise, all rows for a key
    are replaced together.
    """

    key: str
    versions: Sequence[str]
    buckets: int

    @classmethod
    def sized_for(
        cls, spark: SparkSession, key: str, version_cols: Sequence[str]
    ) -> KeyedTableSpec:
        """Create a spec with one bucket per shuffle partition, or per core if shuffle partitions are not configured."""
        num_buckets = (
            spark.conf.get("spark.sql.shuffle.partitions", None)
            or spark.sparkContext.defaultParallelism
        )
        return cls(key, list(version_cols), int(num_buckets))

    def write_base(self, df: DataFrame, uri: str) -> None:
        # Spark skips this shuffle if the data was just shuffled by the same key.
        writer = (
            df.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=uri)

    def read_base(self, spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS"
        with _temp_table_name(spark) as name:
            schema_ddl = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {sql_literal(uri)}"
            )
            return spark.table(name)

    def standing(self, increments: DataFrame) -> DataFrame:
        """Compact increments by dropping superseded rows. Applying the result is equivalent to applying them all."""
        if self.versions:
            return latest_per_key(increments, [self.key], [*self.versions, _NUMBER])
        latest_tombstones = (
            increments.where(_CLEARS)
            .groupBy(self.key)
            .agg(F.max(_NUMBER).alias(_NUMBER))
        )
        return look_up(
            increments, latest_tombstones, latest_tombstones.columns, "left_semi"
        ).select(increments.columns)

    def apply(self, base: DataFrame, increments: DataFrame) -> DataFrame:
        """Merge the increments into the base table and return the result."""
        compacted = self.standing(increments)
        if self.versions:
            return upsert_by_version(base, compacted, self.key, self.versions)
        deleted_keys = increments.where(_CLEARS).select(self.key)
        return replace_groups(
            base, compacted.where(f"NOT {_CLEARS}").select(base.columns), deleted_keys
        )


def as_increment(
    df: DataFrame, increment_no: int, deleted_keys: DataFrame | None = None
) -> DataFrame:
    """Add the increment columns, plus a tombstone for each of ``deleted_keys`` that deletes its earlier rows."""
    tombstones = (
        [] if deleted_keys is None else [deleted_keys.withColumn(_CLEARS, lit(True))]
    )
    return union_all([df.withColumn(_CLEARS, lit(False)), *tombstones]).withColumn(
        _NUMBER, expr(f"{increment_no}L")
    )


def increment_schema(schema: StructType) -> StructType:
    return StructType([*schema]).add(_CLEARS, "boolean").add(_NUMBER, "long")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog entry. The data files are kept on exit."""
    name = f"patchrank_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
