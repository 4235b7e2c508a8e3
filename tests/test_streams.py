"""Streams cut into pieces, delivered out of order, stopped and restarted."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from patchrank.queries import streams
from patchrank.sources.landing import LANDED_SOURCES
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming import records, scores
from patchrank.streaming.increments import StreamOptions
from tests.support import builders as b
from tests.support.expected import Expected
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    reopen_warehouse,
    collect_rows,
    values,
)


@pytest.fixture(scope="module")
def expected(spark):
    return Expected(generate_edge_case_inputs(2))


@pytest.fixture
def deliver(spark, expected, tmp_path, monkeypatch):
    """Runs a stream over a table in three shuffled pieces. It dies right after storing the first."""

    def run(query, table: str) -> Warehouse:
        data_dir = tmp_path / "inputs"
        out_dir = str(tmp_path / "warehouse")
        (data_dir / f"{table}.parquet").mkdir(parents=True)
        for name in expected.inputs.keys() - {table}:
            pyarrow.parquet.write_table(
                to_arrow_table(name, expected.inputs[name]),
                data_dir / f"{name}.parquet",
            )
        rows = Random(0).sample(expected.inputs[table], len(expected.inputs[table]))

        def arrive(piece: int) -> None:
            pyarrow.parquet.write_table(
                to_arrow_table(table, rows[piece::3]),
                Path(data_dir, f"{table}.parquet", f"{piece}.parquet"),
            )

        options = StreamOptions(files_per_batch=1)
        assert query(spark, str(data_dir), out_dir, options).isEmpty()
        arrive(0)
        commit = Change.commit
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Change, "commit", lambda change: commit(change) or 1 / 0)
            query(spark, str(data_dir), out_dir, options)
        arrive(1)
        arrive(2)
        assert_same_rows(
            collect_rows(query(spark, str(data_dir), out_dir, options)),
            expected.rows(query.__name__),
        )
        return Warehouse(spark, out_dir)

    return run


def test_record_files(deliver, expected):
    warehouse = deliver(streams.stream_nvd_pages, "landed_files")
    files = expected.feeds.files("nvd_feed", "nvd_api")
    refused = [
        (file["path"],)
        for file in files
        if not expected.feeds.judge_records([file])["accepted"]
    ]
    assert sorted(
        values(warehouse.read(records.REJECTED_FILES_TABLE), "path")
    ) == sorted(refused)


def test_an_increment_leaves_the_stored_records_untouched(spark, warehouse, tmp_path):
    (tmp_path / "landed_files.parquet").mkdir()
    folders = []
    for day in (15, 16):
        page = b.make_api_page(
            b.at(day), [b.change(number, b.at(day)) for number in range(day, day + 40)]
        )
        pyarrow.parquet.write_table(
            to_arrow_table("landed_files", [page]),
            tmp_path / f"landed_files.parquet/{day}.parquet",
        )
        stored = streams.stream_nvd_pages(spark, str(tmp_path), warehouse.folder.path)
        folders.append(reopen_warehouse(warehouse).locations(records.RECORDS_TABLE))
    assert (
        folders[1][:-1] == folders[0]
        and spark.read.parquet(folders[1][-1]).count() == 40
    )
    assert values(stored.groupBy("last_modified").count()) == [
        (b.at(15), 1),
        (b.at(16), 40),
    ]


def test_scan_reports(deliver):
    deliver(streams.stream_exploited_dependencies, "resolver_reports")
