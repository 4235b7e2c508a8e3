"""Split large JSON documents into chunks for parallel parsing, without loading a whole file into memory.

A feed is a single object with one large array, which Spark's readers cannot split. One task streams the file, tracks
quoting and nesting depth, and splits between array elements. Each chunk is wrapped as a document of the same shape::

    {"format": 2, "items": [A, B, C, D]}     becomes     {"format": 2, "items": [A, B]}   {"items":[ C, D]}

Parsing and validation are left to Spark. A document is valid if and only if all of its chunks are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from patchrank.sources.lines import BlockReader, stream_files, read_whole_files

_CHUNK_SCHEMA = "first INT, text BINARY, sha256 STRING, bytes BIGINT"
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_ARRAY_DEPTH = 2


def read_json_chunks(
    spark: SparkSession, files: Sequence[str], field: str
) -> DataFrame:
    """Split each file on its ``field`` array and return ``(file, first, text, sha256, bytes)`` per chunk.

    ``first`` is the index of the chunk's first element in the full array. Only the last chunk carries the file's hash
    and size, so both are missing if the file cannot be read to the end. On file systems that Arrow cannot open, each
    file is a single chunk.
    """
    chunks = stream_files(spark, files, make_array_splitter(field), _CHUNK_SCHEMA)
    if chunks is None:
        return read_whole_files(spark, files).withColumn("first", lit(0))
    return chunks.repartition("file", "first").withColumn("text", expr("string(text)"))


def make_array_splitter(field: str) -> BlockReader:
    """Build a reader that splits at most once per block, so a chunk is about the size of a block or its largest element.

    A document with a duplicate ``field`` key is ambiguous, so its last chunk is left empty to force a parse failure.
    """
    chunk_prefix = f'{{"{field}":['.encode()
    key_pattern = rf'[{{,]\s*"{re.escape(field)}"\s*:\s*'.encode()

    # Both functions are nested so that they are pickled by value and executors do not need this package.
    def scan_blocks(
        blocks: Iterable[bytes],
    ) -> Iterator[tuple[bytes, bytes, np.ndarray]]:
        """Yield each block, its top-level bytes, and the comma offsets of the nested value still open at its end."""
        depth, is_quoted, is_escaped = 0, False, False
        for block in blocks:
            masked = (
                (b"_" + block[1:] if is_escaped else block)
                .replace(rb"\\", b"__")
                .replace(rb"\"", b"__")
            )
            codes = np.frombuffer(masked, np.uint8)
            in_string = np.logical_xor.accumulate(codes == ord('"')) ^ is_quoted
            unquoted_codes = codes * ~in_string
            depths = depth + np.cumsum(
                _DEPTH_DELTAS.take(unquoted_codes), dtype=np.int32
            )
            top_level_offsets = np.flatnonzero(depths < _ARRAY_DEPTH)
            commas = np.flatnonzero(
                (unquoted_codes == ord(",")) & (depths == _ARRAY_DEPTH)
            )
            yield block, codes[top_level_offsets].tobytes(), commas[
                commas > top_level_offsets.max(initial=-1)
            ]
            depth = depths[-1]
            is_quoted = in_string[-1]
            is_escaped = masked.endswith(b"\\")

    def split_array(blocks: Iterable[bytes]) -> Iterator[dict]:
        hasher = hashlib.sha256()
        top_level_json = bytearray()
        chunk = bytearray()
        size = 0
        start_index = 0
        element_count = 0
        in_target_array = False
        for block, top_level_bytes, commas in scan_blocks(blocks):
            hasher.update(block)
            if top_level_bytes:
                top_level_json += top_level_bytes
                element_count = 0
                in_target_array = bool(
                    re.search(key_pattern + rb"\Z", top_level_json[-1024:])
                )
            size = size + len(block)
            element_count = element_count + len(commas)
            if in_target_array and len(commas):
                before = block[: commas[-1]]
                after = block[commas[-1] + 1 :]
                # Split only between objects, so that a stray comma stays in a chunk for the parser to reject.
                if before.rstrip().endswith(b"}") and after.lstrip().startswith(b"{"):
                    yield {"first": start_index, "text": bytes(chunk + before + b"]}")}
                    start_index = element_count
                    chunk = bytearray(chunk_prefix)
                    block = after
            chunk += block
        text = b"" if len(re.findall(key_pattern, top_level_json)) > 1 else bytes(chunk)
        yield {
            "first": start_index,
            "text": text,
            "sha256": hasher.hexdigest(),
            "bytes": size,
        }

    return split_array
