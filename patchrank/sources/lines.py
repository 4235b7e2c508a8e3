"""Read numbered lines and compute digests from text files without loading a whole file into memory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchrank.functions.expressions import columns
from patchrank.sources.folders import as_pattern
from patchrank.sources.scratch import materialize

ROW_GROUP_BYTES = 4 * 2**20

_DIGEST_SCHEMA = "sha256 STRING, bytes BIGINT, line_feeds BIGINT, head BINARY"
_CHUNK_KEY = ["file", "split", "piece"]
_PIECE_LINES = 2**16
_READ_BYTES = 2**18

BlockReader = Callable[[Iterable[bytes]], Iterator[dict]]


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(file, line_no, line)`` for the files at or under ``paths``, split on line feeds and numbered from 1.

    Uncompressed files are scanned in parallel. A gzipped file is decompressed by one task into row groups that can then
    be read in parallel. Each task counts its own lines, and only per-chunk counts are combined to compute the offsets.
    """
    raw_lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(list(paths), lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    lines = materialize(raw_lines, ROW_GROUP_BYTES).withColumn(
        "piece", expr(f"serial div {_PIECE_LINES}")
    )
    chunks = lines.groupBy(*_CHUNK_KEY).agg(
        *columns("min(serial) AS first", "count(*) AS lines")
    )
    preceding_lines = (
        "sum(lines) OVER (PARTITION BY file ORDER BY split, piece) - lines"
    )
    offsets = materialize(
        chunks.selectExpr(*_CHUNK_KEY, f"{preceding_lines} - first + 1 AS shift")
    )
    return lines.join(offsets, _CHUNK_KEY).selectExpr(
        "file", "serial + shift AS line_no", "line"
    )


def file_digests(
    spark: SparkSession, files: Sequence[str], head_lines: int = 0
) -> DataFrame:
    """Return ``(file, sha256, bytes, line_feeds, head)`` for the decompressed content of each fully readable file.

    ``head`` holds the first ``head_lines`` lines. Hashing is sequential, so each file streams through one task, block
    by block. Falls back to reading whole files with Spark if Arrow cannot open the file system.
    """

    # A nested function is pickled by value, so executors do not need this package.
    def compute_digest(blocks: Iterable[bytes]) -> Iterator[dict]:
        hasher = hashlib.sha256()
        size = 0
        line_feeds = 0
        head = bytearray()
        for block in blocks:
            head += block if line_feeds < head_lines else b""
            hasher.update(block)
            size = size + len(block)
            line_feeds = line_feeds + block.count(b"\n")
        head = b"\n".join(head.split(b"\n", head_lines)[:head_lines])
        yield {
            "sha256": hasher.hexdigest(),
            "bytes": size,
            "line_feeds": line_feeds,
            "head": head,
        }

    if (
        digests := stream_files(spark, files, compute_digest, _DIGEST_SCHEMA)
    ) is not None:
        return digests.withColumn("head", expr("string(head)"))
    return read_whole_files(spark, files).selectExpr(
        "* EXCEPT (text)",
        r"bytes - octet_length(replace(text, '\n', '')) AS line_feeds",
        rf"substring_index(text, '\n', {head_lines}) AS head",
    )


def stream_files(
    spark: SparkSession, files: Sequence[str], read: BlockReader, schema: str
) -> DataFrame | None:
    """Apply ``read`` to each file's decompressed blocks and return the resulting rows with a ``file`` column.

    On an I/O error, rows already produced are kept and the rest of that file is skipped.
    Returns ``None`` if there are no files or Arrow cannot open their file system.
    """
    if not files or not _can_stream(files[0]):
        return None
    output_schema = StructType.fromDDL(f"file STRING, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                fs, path = FileSystem.from_uri(row["uri"])
                with fs.open_input_stream(path) as stream:
                    for record in read(iter(partial(stream.read, _READ_BYTES), b"")):
                        yield pyarrow.RecordBatch.from_pylist(
                            [row | record], arrow_schema
                        )
            except OSError:
                continue

    files_df = spark.createDataFrame(
        pyarrow.table({"file": files, "uri": list(map(_encode_uri, files))})
    )
    num_partitions = min(
        len(files), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return files_df.repartition(num_partitions).mapInArrow(
        read_partition, output_schema
    )


def read_whole_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return ``(file, text, sha256, bytes)`` for each file that Spark can read in full."""
    texts = spark.read.option("ignoreCorruptFiles", True).text(
        list(map(as_pattern, files)), wholetext=True
    )
    digest_exprs = "sha2(value, 256) AS sha256", "bigint(octet_length(value)) AS bytes"
    return texts.selectExpr(
        "_metadata.file_path AS file", "value AS text", *digest_exprs
    )


def _can_stream(file: str) -> bool:
    try:
        fs, path = FileSystem.from_uri(_encode_uri(file))
        return fs.get_file_info(path).is_file
    except (OSError, pyarrow.ArrowException):
        return False


def _encode_uri(file: str) -> str:
    return quote(file.replace("s3a://", "s3://", 1), safe="%/:@")
