"""The output warehouse: plain Parquet folders and a commit log that tracks which of them are current.

::

    <table>/<version>/...            immutable data files
    _commits/0000000007.json         manifest of the folders that make up each table

Parquet folders cannot be updated in place, and a load must update its table and its log atomically. A job therefore
writes new folders, followed by a single commit file. Readers use the latest commit and never see partial writes; a job
that fails before committing has no effect. Superseded folders are retained until they are reclaimed. A single writer
is assumed, and a concurrent writer is rejected at commit time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from copy import deepcopy
from dataclasses import dataclass
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from patchrank.sources.folders import Folder, ManagedFolder
from patchrank.sources.inputs import MissingTable, empty_table
from patchrank.sources.keyed import KeyedTableSpec, as_increment, increment_schema
from patchrank.sources.scratch import new_scratch_path

# Table name suffix for a version that is written but not yet published. A table and its draft share one folder.
DRAFT = "@draft"

_LAYOUT_VERSION = 2
_UNPARTITIONED = ""
_PARTITION_COLUMN = "part"
# A folder is included in a compaction only if the newer folders total at least this fraction of its size.
_COMPACTION_RATIO = 0.25
_SMALL_BYTES = 64 * 2**20


class Warehouse:
    """A snapshot of the tables at one commit, by default the latest. Without ``root``, a new scratch path is used."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, commit_no: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark))
        self.lock = RLock()
        self._made: dict[str, ManagedFolder] = {}
        if commit_no is None:
            commit_no = int(
                (self.folder.last_name("_commits/*.json") or "0").removesuffix(".json")
            )
        self.commit_no = commit_no
        self._state = {"layout": _LAYOUT_VERSION, "tables": {}, "marks": {}}
        if commit_no:
            self._state = json.loads(
                self.folder.read_text(_commit_file_path(commit_no))
            )
        if self._state.get("layout") != _LAYOUT_VERSION:
            raise ValueError(
                f"{self.folder.path} has the layout of another version; bootstrap a new warehouse"
            )

    def has(self, name: str) -> bool:
        return name in self._state["tables"]

    def names(self) -> list[str]:
        return sorted(self._state["tables"])

    def mark(self, key: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as a stream's last batch ID."""
        return self._state["marks"].get(key, default)

    def parts(self, name: str) -> list[str]:
        """Return the partition values, such as dates, of a table written with ``write_parts``."""
        return sorted(self._table(name)["parts"])

    def locations(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data folders, optionally limited to the given partitions."""
        partition_paths = self._table(name)["parts"]
        return [
            self.folder / path
            for partition, paths in partition_paths.items()
            if partitions is None or partition in partitions
            for path in paths
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table or the given partitions. A keyed table's increments are merged on read."""
        schema = StructType.fromJson(self._table(name)["schema"])
        keyed_spec = self._keyed(name)
        if keyed_spec is None:
            return _read_parquet(self.spark, self.locations(name, partitions), schema)
        base_path, *increment_paths = self.locations(name)
        base = keyed_spec.read_base(
            self.spark, Folder(self.spark, base_path).uri, schema
        )
        return (
            keyed_spec.apply(
                base,
                _read_parquet(self.spark, increment_paths, increment_schema(schema)),
            )
            if increment_paths
            else base
        )

    def versions(self, name: str) -> list[str]:
        """Return the names of a keyed table's base and increments, oldest first, or an empty list for other tables."""
        return list(self._paths(name)) if self._keyed(name) else []

    def keys_in(self, name: str, versions: Sequence[str]) -> DataFrame:
        """Return the distinct keys affected by the given ``versions`` of a keyed table."""
        schema = StructType.fromJson(self._table(name)["schema"])
        df = _read_parquet(
            self.spark, [self.folder / version for version in versions], schema
        )
        return df.select(self._keyed(name).key).distinct()

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        return self.read(name) if self.has(name) else empty_table(self.spark, schema)

    def change(self) -> Change:
        return Change(self)

    def compact(self, name: str, most_folders: int = 32) -> None:
        """Compact a table's newest folders when there are too many or a keyed table's increments outgrow its base.

        An older folder is included only if it is not much larger than the newer ones combined. Each row is therefore
        rewritten a logarithmic number of times, and small increments never trigger a rewrite of a large base. The
        table must not be written to during compaction.
        """
        paths = self._paths(name)
        keyed_spec = self._keyed(name)
        if len(paths) <= (1 if keyed_spec else most_folders):
            return
        sizes = [self.folder.size(path) for path in paths]
        needs_full_compaction = keyed_spec and sum(sizes[1:]) > max(
            sizes[0], _SMALL_BYTES
        )
        if needs_full_compaction or len(paths) > most_folders:
            start_index = 0 if needs_full_compaction else len(paths) - 2
            while (
                start_index
                and sum(sizes[start_index:])
                >= _COMPACTION_RATIO * sizes[start_index - 1]
            ):
                start_index -= 1
            with self.change() as txn:
                txn._fold(name, start_index)

    def superseded(self) -> list[str]:
        """List the current tables' unreferenced folders: old versions, dropped partitions and failed jobs' output.

        This includes a running job's uncommitted folders, so act on the list only between jobs.
        """
        tables = filter(
            self.folder.has, {name.removesuffix(DRAFT) for name in self.names()}
        )
        versions = [
            f"{table}/{child}" for table in tables for child in self.folder.names(table)
        ]
        return sorted(self.folder / path for path in self._unused(versions))

    def reclaim(self) -> list[str]:
        """Delete the superseded folders written by this instance and return their paths.

        This bounds the storage used by a long-running process. No other folder is ever deleted: those left by earlier
        processes remain listed in ``superseded``. Call this between jobs, once no reader uses an older commit. It is
        safe to interrupt, since no table references these folders.
        """
        unused_paths = self._unused(self._made)
        for path in unused_paths:
            if path in self._made:
                self._made[path].remove()
                del self._made[path]
            else:
                version, _, partition_dir = path.rpartition("/")
                self._made[version].remove(partition_dir)
        return sorted(self.folder / path for path in unused_paths)

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise MissingTable(f"there is no table {name} in {self.folder.path}")
        return self._state["tables"][name]

    def _paths(self, name: str) -> list[str]:
        return (
            self._table(name)["parts"].get(_UNPARTITIONED, []) if self.has(name) else []
        )

    def _keyed(self, name: str) -> KeyedTableSpec | None:
        return (
            KeyedTableSpec(*self._table(name)["keyed"])
            if self.has(name) and self._table(name)["keyed"]
            else None
        )

    def _new_version(self, name: str) -> tuple[str, ManagedFolder]:
        folder = ManagedFolder(
            self.spark, self.folder / name.removesuffix(DRAFT), prefix=""
        )
        version = f"{name.removesuffix(DRAFT)}/{folder.name}"
        self._made[version] = folder
        return version, folder

    def _unused(self, versions: Collection[str]) -> list[str]:
        """Return the given versions, or partitions within them, that no table in this commit references."""
        referenced = {
            path
            for table in self._state["tables"].values()
            for paths in table["parts"].values()
            for path in paths
        }
        referenced_parents, candidates = {
            path.rpartition("/")[0] for path in referenced
        }, []
        for version in versions:
            candidates += (
                _list_partition_folders(self.folder, version).values()
                if version in referenced_parents
                else [version]
            )
        return [path for path in candidates if path not in referenced]

    def _commit(
        self, writes: list[Callable[[dict], None]], metadata: dict[str, Any]
    ) -> None:
        with self.lock:
            state = deepcopy(self._state)
            for write in writes:
                write(state["tables"])
            state["marks"].update(metadata)
            self.folder.create(
                _commit_file_path(self.commit_no + 1), json.dumps(state).encode()
            )
            self._state, self.commit_no = state, self.commit_no + 1


class Change:
    """A set of writes that become visible atomically, on ``commit`` or when a ``with`` block exits without error."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._writes: list[Callable[[dict], None]] = []
        self._marks: dict[str, Any] = {}

    def __enter__(self) -> Change:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.commit()

    def create(self, name: str, schema: str) -> None:
        """Create an empty table."""
        self._writes.append(
            _TableWrite(name, StructType.fromDDL(schema).jsonValue(), None, {})
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with a new version and return a DataFrame over the written files."""
        return self._write_whole(name, df, cleared=None)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows without modifying existing files and return a DataFrame over the written files."""
        return self._write_whole(name, df, cleared=())

    def merge(
        self, name: str, df: DataFrame, key: str, version_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert one row per key, keeping the existing row if it is newer according to ``version_columns``.

        Only the incoming rows are written, and no existing rows are read. Returns a DataFrame over the written files.
        """
        return self._write_keyed(name, df, key, version_columns)

    def replace_groups(self, name: str, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Replace all rows matching ``keys``, a single-column DataFrame. Keys with no rows in ``df`` are deleted.

        Only the incoming rows and keys are written, and no existing rows are read. Returns the incoming rows.
        """
        (key,) = keys.columns
        return self._write_keyed(name, df, key, (), keys)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        by: str,
        clear: Collection[str] | None = None,
        salt_columns: Sequence[str] = (),
    ) -> None:
        """Clear the partitions in ``clear`` (all by default) and write ``df`` partitioned by the expression ``by``.

        Other partitions keep their files. Rebalancing avoids small files and splits large partitions across tasks.
        ``salt_columns`` distribute a partition further and are not stored.
        """
        version, folder = self.warehouse._new_version(name)
        rebalanced = (
            df.withColumn(_PARTITION_COLUMN, expr(by))
            .hint("rebalance", _PARTITION_COLUMN, *salt_columns)
            .drop(*salt_columns)
        )
        rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        added = _list_partition_folders(self.warehouse.folder, version)
        self._writes.append(
            _TableWrite(name, df.drop(*salt_columns).schema.jsonValue(), clear, added)
        )

    def drop_parts(self, name: str, partitions: Collection[str]) -> None:
        """Drop partitions from a table without reading or writing any rows."""
        table = self.warehouse._table(name)
        self._writes.append(_TableWrite(name, table["schema"], partitions, {}))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any existing table called ``new_name``. No files are moved."""
        self._writes.append(lambda tables: tables.update({new_name: tables.pop(name)}))

    def mark(self, key: str, value: Any) -> None:
        self._marks[key] = value

    def commit(self) -> None:
        if self._writes or self._marks:
            self.warehouse._commit(self._writes, self._marks)
            self._writes, self._marks = [], {}

    def _write_whole(
        self, name: str, df: DataFrame, cleared: Collection[str] | None
    ) -> DataFrame:
        version, folder = self.warehouse._new_version(name)
        df.write.parquet(folder.path)
        self._writes.append(
            _TableWrite(name, df.schema.jsonValue(), cleared, {_UNPARTITIONED: version})
        )
        return _read_parquet(self.warehouse.spark, [folder.path], df.schema)

    def _write_keyed(
        self,
        name: str,
        df: DataFrame,
        key: str,
        version_columns: Sequence[str],
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        warehouse = self.warehouse
        if not warehouse._paths(name):
            return self._write_base(name, df, key, version_columns)
        if warehouse._keyed(name) is None:
            raise ValueError(f"{name} was written whole, and cannot change by key")
        path = self._write_tail(
            name, as_increment(df, warehouse.commit_no + 1, cleared)
        )
        return (
            _read_parquet(warehouse.spark, [path], df.schema) if cleared is None else df
        )

    def _write_base(
        self, name: str, df: DataFrame, key: str, version_columns: Sequence[str]
    ) -> DataFrame:
        spark, (version, folder) = self.warehouse.spark, self.warehouse._new_version(
            name
        )
        keyed_spec = KeyedTableSpec.sized_for(spark, key, version_columns)
        keyed_spec.write_base(df, folder.uri)
        self._writes.append(
            _TableWrite(
                name, df.schema.jsonValue(), None, {_UNPARTITIONED: version}, keyed_spec
            )
        )
        return _read_parquet(spark, [folder.path], df.schema)

    def _write_tail(
        self, name: str, df: DataFrame, start_index: int | None = None
    ) -> str:
        """Append a folder to a table, replacing the folders from ``start_index`` onwards if it is given."""
        version, folder = self.warehouse._new_version(name)
        df.write.parquet(folder.path)

        def update_manifest(tables: dict) -> None:
            tables[name]["parts"][_UNPARTITIONED] = [
                *tables[name]["parts"][_UNPARTITIONED][:start_index],
                version,
            ]

        self._writes.append(update_manifest)
        return folder.path

    def _fold(self, name: str, start_index: int) -> None:
        warehouse = self.warehouse
        keyed_spec = self.warehouse._keyed(name)
        schema = StructType.fromJson(warehouse._table(name)["schema"])
        tail_paths = warehouse.locations(name)[start_index:]
        if keyed_spec is None:
            self._write_tail(
                name, _read_parquet(warehouse.spark, tail_paths, schema), start_index
            )
        elif start_index:
            self._write_tail(
                name,
                keyed_spec.standing(
                    _read_parquet(warehouse.spark, tail_paths, increment_schema(schema))
                ),
                start_index,
            )
        else:
            self._write_base(
                name, warehouse.read(name), keyed_spec.key, keyed_spec.versions
            )


@dataclass(frozen=True)
class _TableWrite:
    """A manifest update for one table: new folders by partition, and the partitions to clear (``None`` for all)."""

    name: str
    schema: dict
    cleared: Collection[str] | None
    added: dict[str, str]
    keyed: KeyedTableSpec | None = None

    def __call__(self, tables: dict) -> None:
        existing = (
            tables[self.name]["parts"]
            if self.name in tables and self.cleared is not None
            else {}
        )
        partitions = {
            partition: paths
            for partition, paths in existing.items()
            if partition not in self.cleared
        }
        for partition, path in self.added.items():
            partitions.setdefault(partition, []).append(path)
        tables[self.name] = {
            "schema": self.schema,
            "parts": partitions,
            "keyed": self.keyed,
        }


def _list_partition_folders(root: Folder, version: str) -> dict[str, str]:
    prefix = f"{_PARTITION_COLUMN}="
    return {
        child.removeprefix(prefix): f"{version}/{child}"
        for child in root.names(version)
        if child.startswith(prefix)
    }


def _commit_file_path(commit_no: int) -> str:
    return f"_commits/{commit_no:010d}.json"


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).format("parquet").load(paths)
