"""Test that JSON chunking preserves content and does not mask malformed documents. All data is synthetic."""

import hashlib
import json
import random

import pytest

from patchrank.operators import gates
from patchrank.plans.tables import Tables
from patchrank.sources import kev, lines, nvd
from patchrank.sources.json_pieces import read_json_chunks, make_array_splitter
from tests.support import builders as b
from tests.support.builders import at
from tests.support.tables import (
    assert_same_rows,
    write_landing_files,
    collect_rows,
    settings_of,
    values,
    write_inputs,
)

EDGE_CASE_TEXTS = ["", "é€", "\\", '"', '\\"', "},{", "]}", '\\\\"},{"', ',"items":[']


def split_document(document: bytes, block_size: int) -> list[dict]:
    return list(
        make_array_splitter("items")(
            document[start : start + block_size]
            for start in range(0, len(document), block_size)
        )
    )


def parse_items(document: bytes) -> list | None:
    try:
        parsed = json.loads(document.decode())
    except ValueError:
        return None
    return (
        parsed["items"]
        if isinstance(parsed, dict) and isinstance(parsed.get("items"), list)
        else None
    )


def generate_edge_case_document(rng: random.Random) -> bytes:
    def generate_objects() -> list[dict]:
        return [
            {rng.choice(EDGE_CASE_TEXTS): rng.choice([*EDGE_CASE_TEXTS, [{}, {}]])}
            for _ in range(4)
        ]

    items = [
        *generate_objects(),
        None,
        "},{",
        [{}, {}],
        {"items": generate_objects()},
        *generate_objects(),
    ]
    document = {
        "before": generate_objects(),
        "note": rng.choice(EDGE_CASE_TEXTS),
        "items": items,
        "after": generate_objects(),
    }
    return json.dumps(
        document, ensure_ascii=False, indent=rng.choice([None, 1])
    ).encode()


@pytest.mark.parametrize("block", [1, 5, 8, 13, 40, 10_000])
def test_chunks_preserve_elements_and_positions(block):
    rng, split_count = random.Random(block), 0
    for document in (generate_edge_case_document(rng) for _ in range(10)):
        chunks = split_document(document, block)
        items = []
        for chunk in chunks:
            assert chunk["first"] == len(items)
            items += parse_items(chunk["text"])
        assert items == parse_items(document)
        assert (chunks[-1]["sha256"], chunks[-1]["bytes"]) == (
            hashlib.sha256(document).hexdigest(),
            len(document),
        )
        split_count += len(chunks) - 1
    assert split_count or block in (1, 10_000)


def test_mutated_document_is_valid_iff_all_chunks_are_valid():
    rng = random.Random(0)
    for _ in range(600):
        document = bytearray(generate_edge_case_document(rng))
        offset = rng.randrange(len(document))
        document[offset : offset + rng.choice([0, 1, 1, 9999])] = rng.choice(
            ["", *',"\\{}[]']
        ).encode()
        parsed_chunks = [
            parse_items(chunk["text"])
            for chunk in split_document(bytes(document), rng.randrange(9, 60))
        ]
        assert (
            None if None in parsed_chunks else sum(parsed_chunks, [])
        ) == parse_items(document)


@pytest.mark.parametrize(
    "listed", ["[{},{},]", "[,{},{}]", "[{},,{}]", '[{},{}],"items":[{},{}]', "{{},{}}"]
)
def test_chunking_does_not_mask_extra_comma_or_duplicate_array(listed):
    for block_size in range(1, 40):
        assert None in [
            parse_items(chunk["text"])
            for chunk in split_document(f'{{"items":{listed}}}'.encode(), block_size)
        ]


def test_single_gzip_file_is_distributed_across_partitions_in_small_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines, "_READ_BYTES", 4096)
    feed = b.make_feed_file(
        at(15),
        2024,
        [b.change(number, at(1), b.sha256(str(number))) for number in range(2000)],
    )
    write_landing_files(tmp_path, feed, zipped=True)
    chunks_df = read_json_chunks(
        spark,
        [(tmp_path / "landing" / f"{feed['path']}.gz").as_uri()],
        "vulnerabilities",
    )
    with settings_of(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        partition_ids, chunk_sizes = zip(
            *chunks_df.selectExpr(
                "spark_partition_id()", "octet_length(text)"
            ).collect()
        )
    assert len(set(partition_ids)) >= min(4, spark.sparkContext.defaultParallelism)
    assert max(chunk_sizes) < 3 * 4096


@pytest.mark.parametrize("can_stream", [True, False])
def test_chunked_feed_matches_unchunked_and_corrupt_feed_yields_no_rows(
    spark, tmp_path, monkeypatch, can_stream
):
    monkeypatch.setattr(lines, "_READ_BYTES", 700)
    monkeypatch.setattr(lines, "_can_stream", lambda _: can_stream)
    changes = [
        b.change(number % 50, at(1), f"{number} {EDGE_CASE_TEXTS[number % 9]}")
        for number in range(80)
    ]
    valid, malformed, truncated, empty = (
        b.make_feed_file(at(day), 2024, changes) for day in (15, 16, 17, 18)
    )
    malformed["text"], empty["text"] = malformed["text"].replace('"40 ', "40 "), ""
    folder_input_dir = write_landing_files(
        tmp_path / "folder", valid, malformed, truncated, zipped=True
    )
    write_landing_files(tmp_path / "folder", empty)
    # Truncate only the gzip trailer, leaving the JSON payload intact.
    archive = tmp_path / "folder" / "landing" / f"{truncated['path']}.gz"
    archive.write_bytes(archive.read_bytes()[:-4])
    table_input_dir = write_inputs(
        tmp_path / "table",
        landed_files=[valid, malformed, truncated | {"text": ""}, empty],
    )

    chunked, unchunked = (
        nvd.stage_records(Tables(spark, path).landed(nvd.FEED_SOURCE))
        for path in (folder_input_dir, table_input_dir)
    )
    assert_same_rows(
        *(
            [{"row": repr(row)} for row in collect_rows(staged.rows)]
            for staged in (chunked, unchunked)
        )
    )
    assert values(
        gates.validate_nvd(chunked).where("accepted OR kept > 0"), "fetched_at", "kept"
    ) == [(at(15), 50)]


@pytest.mark.parametrize("can_stream", [True, False])
def test_chunked_catalog_is_validated_as_one_document_regardless_of_header_position(
    spark, tmp_path, monkeypatch, can_stream
):
    monkeypatch.setattr(lines, "_READ_BYTES", 700)
    monkeypatch.setattr(lines, "_can_stream", lambda _: can_stream)
    entries = [
        b.make_catalog_entry(number, notes=EDGE_CASE_TEXTS[number % 9], count=1)
        for number in range(60)
    ]
    documents = [
        {"catalogVersion": "before", "count": 60, "vulnerabilities": entries},
        {"vulnerabilities": entries, "count": 60, "catalogVersion": "after"},
        {"catalogVersion": "around", "vulnerabilities": entries, "count": 60},
        {"catalogVersion": "miscounted", "vulnerabilities": entries, "count": 59},
        {"catalogVersion": 7, "count": 60, "vulnerabilities": entries},
        {
            "catalogVersion": "faulty",
            "count": 62,
            "vulnerabilities": [*entries[:40], 5, *entries[40:], entries[0]],
        },
        {"catalogVersion": "empty", "count": 0, "vulnerabilities": []},
    ]
    files = [
        b.landed("kev", at(day), json.dumps(document), "kev.json")
        for day, document in enumerate(documents, 1)
    ]
    paths = write_landing_files(tmp_path / "folder", *files, zipped=True), write_inputs(
        tmp_path / "table", landed_files=files
    )
    chunked, unchunked = (
        kev.stage_catalogs(Tables(spark, path).landed("kev")) for path in paths
    )

    assert_same_rows(
        collect_rows(kev.catalog_entries(chunked)),
        collect_rows(kev.catalog_entries(unchunked)),
    )
    assert_same_rows(collect_rows(chunked.files), collect_rows(unchunked.files))
    problems = gates.kev_entry_problems(chunked)
    assert values(problems, "position", "problem") == [
        (40, "not_object"),
        (61, "repeated_id"),
    ]
    verdicts = [
        verdict
        for _, verdict in values(
            gates.validate_kev(chunked, problems, 0), "fetched_at", "verdict"
        )
    ]
    assert verdicts == [*["accepted"] * 3, *["invalid"] * 3, "empty"]
