"""Named DataFrames that are defined on first access and memoized."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from threading import RLock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from patchrank.session import run_concurrently
from patchrank.sources.scratch import materialize
from patchrank.sources.warehouse import Change, Warehouse


def table(define: Callable[[Any], DataFrame]) -> property:
    """Expose a ``LazyTables`` method as a memoized table property of the same name."""
    return property(
        lambda tables: tables.resolve(define.__name__, partial(define, tables)),
        doc=define.__doc__,
    )


class LazyTables:
    """A thread-safe registry of tables exposed as attributes.

    A table remains a lazy plan unless it is already stored, is written by the job, or is materialized for reuse. This
    lets a single query compute only what it needs, while a build reuses intermediate results.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._writers: dict[str, Callable[[DataFrame], DataFrame]] = {}
        self._known: dict[str, DataFrame] = {}
        self._on_disk: set[str] = set()
        self._locks: dict[str, RLock] = {}

    def reading(self, warehouse: Warehouse, names: Collection[str]) -> Self:
        """Read the named tables from the warehouse instead of computing them."""
        self._readers |= {name: partial(warehouse.read, name) for name in names}
        return self

    def given(self, **overrides: DataFrame) -> Self:
        """Use already materialized DataFrames for the named tables instead of computing them."""
        self._readers |= {name: partial(overrides.get, name) for name in overrides}
        return self

    def taking(self, name: str, reader: Callable[[], DataFrame]) -> Self:
        """Register a ``reader`` that returns the table's materialized data on first access."""
        self._readers[name] = reader
        return self

    def writing(
        self,
        transaction: Change,
        names: Collection[str],
        prefix: str = "",
        suffix: str = "",
    ) -> Self:
        """Write the named tables to ``transaction`` on first access. Downstream tables then read the written data."""
        self._writers |= {
            name: partial(transaction.replace, prefix + name + suffix) for name in names
        }
        return self

    def sharing(self, *names: str, without: Collection[str] = ()) -> Self:
        """Materialize the named tables on first access, so that several downstream tables can reuse them.

        ``without`` lists columns that the job never reads, which are dropped before materializing.
        """
        unmaterialized = [name for name in names if not self.is_written(name)]
        self._writers |= dict.fromkeys(
            unmaterialized, lambda df: materialize(df.drop(*without))
        )
        return self

    def is_stored(self, name: str) -> bool:
        """Return whether the table is read from storage rather than computed."""
        return name in self._readers

    def is_written(self, name: str) -> bool:
        """Return whether using the table reads files rather than re-executing its plan."""
        return self.is_stored(name) or name in self._writers or name in self._on_disk

    def keep(self, *names: str) -> None:
        """Materialize the named tables eagerly and concurrently, so that later uses read from disk."""
        run_concurrently(
            self.spark,
            *(partial(self._keep, name) for name in names if name not in self._on_disk),
        )

    def together(self, *names: str) -> list[DataFrame]:
        """Return the named tables, resolving them concurrently so that their eager steps run in parallel."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def resolve(self, name: str, define: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, calling ``define`` at most once."""
        with self._locks.setdefault(name, RLock()):
            if name not in self._known:
                df = self._readers.get(name, define)()
                self._known[name] = (
                    self._writers[name](df) if name in self._writers else df
                )
                if self.is_written(name):
                    self._on_disk.add(name)
            return self._known[name]

    def _keep(self, name: str) -> None:
        with self._locks.setdefault(name, RLock()):
            df = getattr(self, name)
            if name not in self._on_disk:
                self._known[name] = materialize(df)
                self._on_disk.add(name)
