"""Helpers for writing, reading and comparing small test tables."""

from __future__ import annotations

import gzip
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchrank.queries import sql
from patchrank.sources.inputs import SCHEMAS
from patchrank.sources.warehouse import Warehouse
from tests.support.builders import landed


def to_arrow_table(name: str, rows: list[dict]) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pyarrow.parquet.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_files(data_dir: Path, *files: dict, zipped: bool = False) -> str:
    """Write ``landed_files`` rows as files in the landing directory under ``data_dir``."""
    for file in files:
        path = data_dir / "landing" / file["path"]
        content = file["text"].encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        if file.get("manifest"):
            path.with_suffix(".meta").write_bytes(file["manifest"].encode())
        Path(f"{path}.gz" if zipped else path).write_bytes(
            gzip.compress(content) if zipped else content
        )
    return str(data_dir)


def with_landing_names(files: list[dict]) -> list[dict]:
    """Return ``landed_files`` rows with paths that encode their source, fetch time and requested day."""
    names = [
        f"{index}_{file.get('requested_day')}.txt" for index, file in enumerate(files)
    ]
    return [
        file | landed(file["source"], file["fetched_at"], file["text"], name)
        for file, name in zip(files, names)
    ]


def read_inputs(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new ``Warehouse`` on the same path, as a separate process would."""
    return Warehouse(warehouse.spark, warehouse.folder.path)


@contextmanager
def settings_of(spark: SparkSession, conf: dict[str, str]):
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def run_sql(query_name: str, inputs: dict[str, pyarrow.Table]) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name, arrow_table in inputs.items():
            connection.register(table_name, arrow_table)
        result = connection.sql(sql.build_statement(query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are rounded to tolerate summation error."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple((column, normalize_value(row[column])) for column in sorted(row))
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows: {extra[:2]}\n{len(missing)} missing rows: {missing[:2]}"
        )
