"""Test that landing folder reads match the table's rows and validation results, and split large files across tasks."""

import gzip
from datetime import date

import pytest

from patchrank.operators import gates, loads
from patchrank.plans.tables import Tables
from patchrank.queries import get_example_queries
from patchrank.sources import epss, lines
from tests.support import builders as b
from tests.support.builders import at
from tests.support.expected import Expected
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.tables import (
    assert_same_rows,
    write_landing_files,
    with_landing_names,
    collect_rows,
    settings_of,
    values,
    write_inputs,
)

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Write edge-case landing files, gzipping every other one, and return the data directory and expected results."""
    inputs = generate_edge_case_inputs(3)
    folder = tmp_path_factory.mktemp("inputs")
    files = with_landing_names(inputs.pop("landed_files"))
    write_landing_files(folder, *files[::2])
    write_landing_files(folder, *files[1::2], zipped=True)
    return write_inputs(folder, **inputs), Expected(inputs | {"landed_files": files})


@pytest.mark.parametrize(
    "name",
    "epss_file_headers read_epss_files validate_epss_batches read_nvd_files validate_nvd_batches verify_feed_files"
    " read_kev_files kev_entry_problems validate_kev_batches append_load_log".split(),
)
def test_landing_folder_query_results_match_landed_table(spark, odd_folder, name):
    data_dir, expected = odd_folder
    assert_same_rows(
        collect_rows(get_example_queries()[name](spark, data_dir)), expected.rows(name)
    )


def test_line_numbers_are_preserved_across_splits_and_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "_PIECE_LINES", 37)
    input_lines = [
        "é" * (number % 9) + "\r" * (number % 4 == 0) for number in range(1500)
    ] + ["no line feed"]
    (tmp_path / "plain.txt").write_bytes("\n".join(input_lines).encode())
    (tmp_path / "zipped.txt.gz").write_bytes(
        gzip.compress("\n".join(input_lines).encode())
    )
    with settings_of(spark, SMALL_SPLITS):
        lines_df = lines.numbered_lines(spark, [str(tmp_path)])
    assert sorted(map(tuple, lines_df.drop("file").collect())) == sorted(
        [*enumerate(input_lines, 1)] * 2
    )


@pytest.mark.parametrize("can_stream", [True, False])
def test_truncated_gzip_is_rejected_despite_valid_leading_lines(
    spark, tmp_path, monkeypatch, can_stream
):
    monkeypatch.setattr(lines, "_can_stream", lambda _: can_stream)
    valid, truncated = (
        b.make_score_file(at(day), date(2025, 9, day), range(30_000), part=" [ü+%]")
        for day in (15, 16)
    )
    write_landing_files(tmp_path, valid, truncated, zipped=True)
    # Simulate an interrupted download.
    archive = tmp_path / "landing" / f"{truncated['path']}.gz"
    archive.write_bytes(archive.read_bytes()[:-2000])
    scores = epss.read_scores(Tables(spark, str(tmp_path)).landed("epss"))
    validation_results = values(
        gates.validate_epss(scores), "bad_files", "row_count", "accepted"
    )
    assert validation_results == [(0, 30_000, True), (1, 0, False)]
    log_rows = values(loads.epss_log_rows(scores.files), "path", "sha256")
    assert log_rows == [
        (valid["path"], b.sha256(valid["text"])),
        (truncated["path"], b.sha256("")),
    ]
