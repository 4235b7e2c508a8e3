"""Tests for the CLI ingestion commands. Build and read commands are tested with the daily run."""

import json
from datetime import date

import pyarrow.parquet
import pytest

from patchrank import cli
from tests.support import builders as b
from tests.support.builders import at
from tests.support.tables import (
    to_arrow_table,
    write_landing_files,
    reopen_warehouse,
    values,
)


@pytest.fixture
def command(spark, warehouse, inputs, capsys):
    data_dir = inputs(
        landed_files=[
            b.catalog(at(15), []),
            b.make_score_file(at(15), date(2025, 8, 2)),
            b.make_feed_file(at(15), 2024, [b.change(1, at(1))]),
            b.make_api_page(at(16), [b.change(2, at(15))]),
        ]
    )

    def run_cli(*arguments: str) -> tuple[int, str]:
        path_args = ["--input", data_dir, "--warehouse", warehouse.folder.path]
        return cli.main(
            [*arguments, *path_args, "--now", "2025-09-20T18:00"], spark
        ), "".join(capsys.readouterr())

    return run_cli


def test_initial_nvd_load_starts_from_yearly_feeds(command, warehouse):
    assert command("ingest", "nvd", "--feed-years", "2024") == (
        0,
        "nvd: 2 loaded, 0 failed\n",
    )
    assert values(reopen_warehouse(warehouse).read("nvd_records"), "cve_id") == [
        (b.cve(1),),
        (b.cve(2),),
    ]
    exit_code, output = command("reload", "--years", "2003", "2024")
    assert exit_code == 1 and output.endswith("failed: no feed for 2003\n")


def test_invalid_feed_year_fails_fast(command, warehouse):
    exit_code, output = command("reload", "--years", "1999", "2024")
    assert (exit_code, reopen_warehouse(warehouse).commit_no) == (
        1,
        0,
    ) and "no feed for 1999" in output


def test_first_run_requires_only_landed_files(spark, warehouse, tmp_path, capsys):
    def run_cli(*arguments: str) -> tuple[int, str]:
        common_args = [
            "--input",
            str(tmp_path),
            "--warehouse",
            warehouse.folder.path,
            "--now",
            "2025-09-20T18:00",
        ]
        return cli.main([*arguments, *common_args], spark), "".join(capsys.readouterr())

    landed_files = [
        b.catalog(at(15), [b.make_catalog_entry(1)]),
        b.make_feed_file(at(15), 2024, [b.change(1, at(1))]),
    ]
    pyarrow.parquet.write_table(
        to_arrow_table("landed_files", landed_files), tmp_path / "landed_files.parquet"
    )
    assert run_cli("status")[0] == run_cli("ingest", "kev")[0] == 0
    exit_code, output = run_cli("status")
    assert exit_code == 0 and "2025.09.15" in output
    exit_code, output = run_cli("ingest", "all", "--feed-years", "2024")
    assert exit_code == 0 and "deps" not in output
    assert run_cli("ingest", "deps")[0] == 1

    exit_code, output = run_cli(
        "bootstrap", "--feed-years", "2024", "--out", str(tmp_path / "site")
    )
    assert exit_code == 0 and "skipped" in output
    assert values(
        spark.read.json(str(tmp_path / "site" / "priorities.jsonl")), "cve_id"
    ) == [(b.cve(1),)]


@pytest.mark.parametrize(
    ("day", "status", "message"),
    [
        ("2025-08-02", 0, "1 loaded"),
        ("2025-08-03", 1, "have landed"),
        ("2020-01-01", 1, "before 2021-04-14"),
    ],
)
def test_ingests_epss_for_specified_date(command, day, status, message):
    result = command("ingest", "epss", "--day", day, "--min-score-rows", "20")
    assert result[0] == status and message in result[1]


def test_query_uses_given_time_and_default_min_row_count(command, warehouse):
    assert (
        command("query", "check_freshness")[0]
        == command("query", "validate_epss_batches")[0]
        == 0
    )
    assert set(
        values(reopen_warehouse(warehouse).read("query/check_freshness"), "checked_at")
    ) == {(at(20, 18),)}
    assert values(
        reopen_warehouse(warehouse).read("query/validate_epss_batches"),
        "row_count",
        "accepted",
    ) == [(20, False)]


def test_rejected_batch_returns_nonzero_exit_code(command):
    exit_code, output = command("ingest", "kev")
    assert exit_code == 1 and "failed: kev: 0 loaded, 1 failed" in output


def test_ingest_succeeds_once_rejected_batch_is_superseded(
    spark, warehouse, inputs, capsys
):
    def run_ingest(*landed_files: dict) -> int:
        path_args = [
            "--input",
            inputs(landed_files=list(landed_files)),
            "--warehouse",
            warehouse.folder.path,
        ]
        return cli.main(["ingest", "kev", *path_args], spark)

    invalid_file = b.catalog(at(15), [])
    valid_file = b.catalog(at(16), [b.make_catalog_entry(1)])
    assert [
        run_ingest(invalid_file),
        run_ingest(),
        run_ingest(invalid_file, valid_file),
    ] == [1, 1, 0]
    assert capsys.readouterr().out.endswith("kev: 1 loaded, 1 failed\n")


def test_daily_succeeds_and_publishes_site_when_rejected_batch_is_superseded(
    spark, warehouse, tmp_path
):
    landed_files = [
        b.catalog(at(15), []),
        b.catalog(at(16), [b.make_catalog_entry(1)]),
        b.catalog(at(25), []),
    ]
    write_landing_files(
        tmp_path,
        *landed_files,
        b.make_feed_file(at(15), 2024, [b.change(1, at(14))]),
        zipped=True
    )
    path_args = [
        "--input",
        str(tmp_path),
        "--warehouse",
        warehouse.folder.path,
        "--site",
        str(tmp_path / "site"),
    ]
    assert (
        cli.main(
            ["daily", *path_args, "--feed-years", "2024", "--now", "2025-09-20T18:00"],
            spark,
        )
        == 0
    )
    assert values(
        reopen_warehouse(warehouse).read("runs"), "loaded", "refused", "failed_sources"
    ) == [(2, 1, [])]
    assert [
        row["cve_id"]
        for row in json.loads((tmp_path / "site/priorities.json").read_text())
    ] == [b.cve(1)]


def test_small_epss_batch_is_rejected_unless_min_row_count_is_lowered(command):
    assert "loaded" not in command("backfill", "--since", "2025-08-01")[1]
    assert (
        "loaded"
        in command("backfill", "--since", "2025-08-01", "--min-score-rows", "20")[1]
    )
    assert "recent" in command("prune")[1]


def test_stream_and_query_commands_persist_results(command, warehouse):
    assert (
        command("stream", "records")[0] == command("query", "verify_feed_files")[0] == 0
    )
    assert reopen_warehouse(warehouse).read("streamed_records").count() == 2
    assert values(
        reopen_warehouse(warehouse).read("query/verify_feed_files"), "verdict"
    ) == [("ok",)]


@pytest.mark.parametrize(
    "arguments",
    [("build", "--mission-impact", "huge"), ("top", "--limit", "0"), ("reload",)],
)
def test_invalid_options_fail_fast(command, warehouse, arguments):
    with pytest.raises(SystemExit):
        command(*arguments)
    assert reopen_warehouse(warehouse).commit_no == 0
