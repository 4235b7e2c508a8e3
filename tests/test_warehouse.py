from pathlib import Path
from unittest.mock import Mock

import pytest

from patchrank.sources.folders import ManagedFolder
from patchrank.sources.inputs import MissingTable, literal_table
from patchrank.sources.scratch import materialize, get_scratch_root, temporary_tables
from patchrank.sources.warehouse import Warehouse
from tests.support.tables import reopen_warehouse, values


def test_transaction_is_atomic(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("first", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.change() as txn:
        txn.replace("first", spark.range(5))
        txn.replace("second", spark.range(5))
        raise ZeroDivisionError
    assert values(reopen_warehouse(warehouse).read("first")) == [(0,)]
    with pytest.raises(MissingTable):
        reopen_warehouse(warehouse).read("second")


def test_concurrent_writer_is_rejected_and_earlier_commits_stay_readable(
    spark, warehouse
):
    concurrent_writer = reopen_warehouse(warehouse)
    for row_count in (1, 2):
        with warehouse.change() as txn:
            txn.replace("numbers", spark.range(row_count))
    with pytest.raises(FileExistsError), concurrent_writer.change() as txn:
        txn.replace("numbers", spark.range(9))
    assert reopen_warehouse(warehouse).read("numbers").count() == 2
    assert (
        Warehouse(spark, warehouse.folder.path, commit_no=1).read("numbers").count()
        == 1
    )


def test_partitions_update_independently_and_superseded_folders_are_listed_but_retained(
    spark, warehouse
):
    with warehouse.change() as txn:
        txn.write_parts("numbers", spark.range(3), by="id % 3")
    initial_paths = {
        partition: warehouse.locations("numbers", [partition]) for partition in "012"
    }
    with warehouse.change() as txn:
        txn.write_parts("numbers", spark.range(3, 5), by="id % 3", clear=["0"])
        txn.drop_parts("numbers", ["2"])
    assert values(warehouse.read("numbers")) == [(1,), (3,), (4,)]
    assert values(warehouse.read("numbers", ["1"])) == [(1,), (4,)]
    assert warehouse.superseded() == initial_paths["0"] + initial_paths["2"]
    assert all(Path(path).exists() for path in warehouse.superseded())


def test_compaction_preserves_all_rows(spark, warehouse):
    for _ in range(3):
        with warehouse.change() as txn:
            txn.append("log", spark.range(1))
    warehouse.compact("log", most_folders=2)
    assert (len(warehouse.locations("log")), values(warehouse.read("log"))) == (
        1,
        [(0,)] * 3,
    )


def test_merge_replaces_equal_and_older_versions_before_and_after_compaction(
    spark, warehouse
):
    increments = [
        [(1, 5, "a"), (2, 5, "a"), (3, 5, "a")],
        [(1, 4, "b"), (2, 5, "b"), (4, 1, "b")],
        [(2, 5, "c")],
    ]
    for rows in increments:
        with warehouse.change() as txn:
            txn.merge(
                "notes",
                literal_table(spark, "id INT, version INT, note STRING", rows),
                "id",
                ["version"],
            )
    expected = [(1, 5, "a"), (2, 5, "c"), (3, 5, "a"), (4, 1, "b")]
    assert values(reopen_warehouse(warehouse).read("notes")) == expected
    warehouse.compact("notes", most_folders=2)
    assert (len(warehouse.locations("notes")), values(warehouse.read("notes"))) == (
        1,
        expected,
    )


def test_compaction_merges_small_increments_without_rewriting_large_base(
    spark, warehouse
):
    def replace_and_compact(df, *keys: int) -> None:
        with warehouse.change() as txn:
            txn.replace_groups(
                "lists", df, literal_table(spark, "key BIGINT", zip(keys))
            )
        warehouse.compact("lists", most_folders=3)

    replace_and_compact(
        spark.range(20_000).selectExpr("id div 2 AS key", "md5(string(id)) AS item")
    )
    base_paths = warehouse.locations("lists")
    for rows, keys in [
        ([(1, "a"), (1, "b")], (1, 2)),
        ([(3, "c")], (3,)),
        ([(1, "d")], (1, 3)),
        ([(3, "e")], (3,)),
    ]:
        replace_and_compact(
            literal_table(spark, "key BIGINT, item STRING", rows), *keys
        )
    assert (warehouse.locations("lists")[:1], len(warehouse.locations("lists"))) == (
        base_paths,
        3,
    )
    stored_df = reopen_warehouse(warehouse).read("lists")
    assert (stored_df.count(), values(stored_df.where("key BETWEEN 1 AND 3"))) == (
        19_996,
        [(1, "d"), (3, "e")],
    )


def test_reclaim_removes_only_unreferenced_folders_written_by_same_instance(
    spark, warehouse, monkeypatch
):
    def write_tables(target: Warehouse) -> list[str]:
        with target.change() as txn:
            txn.replace("whole", spark.range(1))
            txn.write_parts("parts", spark.range(2), by="id")
        return sorted(target.locations("parts") + target.locations("whole"))

    initial_paths = write_tables(warehouse)
    reopened = reopen_warehouse(warehouse)
    stale, (dropped, *current) = write_tables(reopened), write_tables(reopened)
    with reopened.change() as txn:
        txn.drop_parts("parts", ["0"])
    unmanaged_dir = Path(reopened.folder / "whole/notes")
    unmanaged_dir.mkdir()

    original_remove = ManagedFolder.remove
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            ManagedFolder, "remove", lambda *args: original_remove(*args) or 1 / 0
        )
        reopened.reclaim()
    assert values(reopen_warehouse(reopened).read("whole")) == [(0,)]
    assert (
        reopened.reclaim() == sorted([str(Path(stale[0]).parent), stale[-1], dropped])
        and reopened.reclaim() == []
    )
    assert not any(Path(path).exists() for path in [*stale, dropped])
    assert reopened.superseded() == sorted(
        [str(Path(initial_paths[0]).parent), initial_paths[-1], str(unmanaged_dir)]
    )
    assert values(reopen_warehouse(reopened).read("parts")) == [(1,)] and all(
        Path(path).is_dir() for path in current
    )


def test_scratch_tables_use_checkpoint_dir_and_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with temporary_tables(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
    assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
