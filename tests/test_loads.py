"""Tests for the warehouse state after multiple load runs."""

import gzip
from datetime import date

import pytest
from patchrank.plans.tables import Tables
from patchrank.sources import landing
from tests.support import builders as b
from tests.support.builders import at
from tests.support.tables import to_arrow_table, assert_same_rows, collect_rows, values

NOW = at(20, 18)


def test_folder_of_plain_and_gzipped_files_matches_landed_table(spark, tmp_path):
    files = [
        b.catalog(at(15), [b.make_catalog_entry(1)], name="a catalog+1.json"),
        b.make_score_file(at(16), date(2025, 9, 16)),
        b.make_feed_file(at(17), 2024, [b.change(1, at(1), text="ünïcode")]),
        b.landed("nvd_api", at(18), "", "empty.json"),
        b.landed("nvd_api", at(18), "", "corrupt.json"),
    ]
    catalog, scores, feed, empty, corrupt = files
    content_by_path = {
        catalog["path"]: catalog["text"].encode(),
        scores["path"] + ".gz": gzip.compress(scores["text"].encode()),
        feed["path"] + ".gz": gzip.compress(feed["text"].encode()),
        feed["path"].replace(".json", ".meta"): feed["manifest"].encode(),
        empty["path"]: b"",
        "kev/.still-downloading/catalog.json": b"{",
        # Simulate an interrupted download.
        corrupt["path"] + ".gz": gzip.compress(feed["text"].encode())[:40],
    }
    for path, content in content_by_path.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes(content)
    landed_df = (
        Tables(spark, str(tmp_path))
        .landed(*landing.LANDED_SOURCES)
        .digests(head_lines=10_000)
    )
    expected = to_arrow_table("landed_files", files)
    assert_same_rows(
        collect_rows(
            landed_df.withColumnRenamed("head", "text")[expected.column_names]
        ),
        expected.to_pylist(),
    )

    flat_folder = landing.LandedFolders.flat(
        spark, str((tmp_path / "landing" / feed["path"]).parent), "nvd_feed", at(17)
    )
    actual = values(flat_folder.digests(head_lines=10_000), "url", "head", "manifest")
    assert actual == [(feed["url"], feed["text"], feed["manifest"])]
