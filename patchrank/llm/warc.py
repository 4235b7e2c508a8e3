"""Write web pages to WARC archives and read archives in parallel, with multiple splits per file.

Tasks open files through Arrow filesystems, so the directory can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchrank.functions.expressions import columns
from patchrank.llm.batches import prepare_workers
from patchrank.llm.warc_records import WarcReader, GzipMember, serialize_record
from patchrank.operators.relational import look_up
from patchrank.sources.folders import Folder, ManagedFolder
from patchrank.sources.scratch import materialize

_RECORD_SCHEMA = """file STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING, refers_to_id STRING,
    page_id BIGINT, url STRING, headers MAP<STRING, STRING>, payload BINARY, payload_bytes BIGINT,
    payload_digest STRING"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
) -> None:
    """Append ``*.warc.gz`` files to a directory, with one record per ``(page_id, url, html)`` row, dated in UTC.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response, and the others as revisit records that refer to it and have no payload. Output rolls over to a new file
    at ``file_bytes``. Files are staged first, and only those from task attempts that Spark accepted are committed, so
    retries leave no duplicates.

    Null html becomes an empty payload, and long payloads are not truncated. A null url is written as ``about:blank``,
    and whitespace in a url is percent-encoded. Null ids sort lowest. Rows that tie for the largest id are all written
    as responses. Other columns are ignored, and empty input creates the directory but no files.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    payload_aggs = columns(
        "max(struct(page_id, url)) AS original", "count(*) AS copies"
    )
    payload_stats = (
        hashed_pages.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*payload_aggs)
    )
    with_originals = look_up(
        hashed_pages, payload_stats.where("copies > 1"), ["content"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original.page_id <=> page_id, NULL, original) AS original",
    )

    output_dir = Folder(spark, path).make()
    staging_dir = ManagedFolder(spark, output_dir.uri)
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    staging_uri = staging_dir.path
    output_uri = output_dir.uri
    run_id = uuid4().hex[:12]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            staged_file = f"{staging_uri}/{uuid4().hex}"
            _write_file(staged_file, chain([first_member], members), file_bytes)
            target_file = f"{output_uri}/{run_id}-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            yield pa.record_batch({"draft": [staged_file], "name": [target_file]})

    staging_dir.make()
    try:
        manifest = materialize(
            with_originals.mapInArrow(write_files, "draft STRING, name STRING")
        )
        manifest.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
            _commit_files, manifest.schema
        ).count()
    finally:
        staging_dir.remove()


def read_warc(spark: SparkSession, path: str, split_bytes: int = 2**24) -> DataFrame:
    """Read one row per record from the ``*.warc.gz`` files at ``path``, which use per-record gzip compression.

    Each file is divided into splits of ``split_bytes``. A task scans its split for the gzip magic bytes, accepts a
    candidate only if it decompresses to valid WARC headers, and reads the records that start within the split. No
    index is needed.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from ``payload`` as read. All three are null
    for revisit records; see ``resolve_revisits``. A corrupt byte range produces a row with ``record_type`` set to
    ``damaged`` and the range's ``offset`` and ``length``, and reading resumes after it. Empty files and directories
    produce no rows.
    """
    prepare_workers(spark)
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    split_starts = f"explode(sequence(0L, length - 1, {split_bytes})) AS start"
    splits = materialize(files.selectExpr("path", "length", split_starts))
    num_splits, total_bytes = splits.selectExpr(
        "count(*)", f"coalesce(sum(least(length - start, {split_bytes})), 0)"
    ).first()
    num_partitions = max(
        1,
        min(
            num_splits,
            max(
                total_bytes // max(split_bytes, _BATCH_BYTES),
                2 * spark.sparkContext.defaultParallelism,
            ),
        ),
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_split(
                split["path"],
                split["length"],
                split["start"],
                split["start"] + split_bytes,
            ):
                rows.append(row)
                buffered_bytes += row["length"] + (row.get("payload_bytes") or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.repartition(num_partitions).mapInArrow(read_splits, schema)


def resolve_revisits(
    records: DataFrame,
    fill_columns: Sequence[str] = ("payload", "payload_bytes", "payload_digest"),
) -> DataFrame:
    """Populate each revisit's ``fill_columns`` from its response, and add that response's page id as ``refers_to``.

    These columns are null if the response is not in ``records``. ``records`` is evaluated more than once.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = records.drop("refers_to")
    responses = records.where(~is_revisit).selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *fill_columns
    )
    responses = responses.dropDuplicates(["refers_to_id"])
    revisits = look_up(
        records.where(is_revisit).drop(*fill_columns),
        responses,
        ["refers_to_id"],
        "left",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest, date)
        headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    return serialize_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if original else payload)
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_file(uri: str, members: Iterable[bytes], file_bytes: int) -> None:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in members:
            file.write(member)
            if file.tell() >= file_bytes:
                return


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move staged files to their final paths. Files that were already moved are skipped, so retries are idempotent."""
    for batch in batches:
        for entry in batch.to_pylist():
            filesystem, target = _resolve_filesystem(entry["name"])
            if filesystem.get_file_info(target).type == fs.FileType.NotFound:
                filesystem.move(_resolve_filesystem(entry["draft"])[1], target)
        yield batch


def _read_split(uri: str, file_size: int, start: int, end: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
        for member in WarcReader(file, file_size).members(start, min(end, file_size)):
            yield from _member_to_rows(uri, member)


def _member_to_rows(uri: str, member: GzipMember) -> Iterator[dict]:
    location = {
        "file": uri,
        "offset": member.start,
        "length": member.end - member.start,
    }
    if not member.records:
        yield location | {"record_type": "damaged"}
    for record in member.records:
        headers = record.headers
        page_id = record.headers.get("warc-page-id", "")
        row = location | {
            "record_type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "refers_to_id": headers.get("warc-refers-to"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": headers.get("warc-target-uri"),
            "headers": headers,
        }
        if row["record_type"] != "revisit":
            payload = record.payload
            row |= {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": _payload_digest(payload),
            }
        yield row


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
