"""Store token ids as Parquet list columns, laid out for column pruning and predicate pushdown.

A store is a directory with two plain Parquet tables. ``tokens`` holds ``(doc_id, part, offset, n_tokens, ids)``,
sorted by ``doc_id`` within and across files; ``offset`` is the document's token offset within its partition
(``part``). ``parts`` holds ``(part, part_start, part_tokens, longest)`` for each partition. It is written last, so its
presence marks the store as complete.

Metadata-only reads never scan the ``ids`` pages. Filters on ``doc_id`` or token position skip row groups using their
statistics, and pages using the page index.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from patchrank.functions.expressions import columns
from patchrank.llm.batches import (
    TEXT,
    to_list_array,
    to_string_array,
    unpack_list_array,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
    unpack_string_array,
)
from patchrank.llm.word_cache import SLICE_BYTES, WordCache

_TOKENS_SCHEMA = (
    "doc_id BIGINT, part INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_PARTS_SCHEMA = "part INT, part_start BIGINT, part_tokens BIGINT, longest BIGINT"

_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
# Punctuation that ends a word. Characters used in special tokens are excluded so those tokens are not split.
_ENDS_WORD = np.array(
    [chr(byte) in set(string.punctuation) - set("<>[]|_") for byte in range(256)]
)
# UTF-8 lead bytes of all non-ASCII whitespace characters, keyed by encoded length.
_WHITESPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings for token ids.

    ``dictionary`` encoding bit-packs each id to the minimum width needed for the row group's vocabulary.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be dictionary or delta")

    def options(self) -> dict[str, str | int | bool]:
        # The Parquet v2 writer delta-encodes integers wherever dictionary encoding is not used.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each ``text`` using a ``tokenizers`` file, append ``end_id``, and write a new store at ``path``.

    Null or empty text is stored as just ``end_id``, and long text is stored untruncated in a single list. Null ids
    sort first, rows with the same id are ordered by text, and duplicate rows are preserved. Other columns are ignored.
    Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition.value)
        tokens_written = 0
        for batch in batches:
            offsets, ids = unpack_list_array(
                pa.concat_arrays(
                    [encode(t) for t in iter_slices(batch["text"], SLICE_BYTES)]
                )
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            token_columns = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(offsets, ids),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"], **token_columns}
            )
            tokens_written += len(ids)

    # Sort before tokenizing, because range partitioning evaluates its input twice to find the partition bounds.
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encoded = sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

    part_aggs = columns("sum(n_tokens) AS part_tokens", "max(n_tokens) AS longest")
    parts = (
        _table(spark, path, "tokens", _TOKENS_SCHEMA)
        .groupBy("part")
        .agg(*part_aggs)
        .toArrow()
        .sort_by("part")
    )
    parts = parts.add_column(
        1,
        "part_start",
        pa.array(lengths_to_offsets(parts["part_tokens"].to_numpy())[:-1]),
    )
    spark.createDataFrame(parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset."""
    return _with_start_offset(
        _table(spark, path, "tokens", _TOKENS_SCHEMA),
        _table(spark, path, "parts", _PARTS_SCHEMA),
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global positions ``[start, end)``, with the same schema as ``read_tokens``."""
    parts = _table(spark, path, "parts", _PARTS_SCHEMA).where(
        f"part_start < {end} AND part_start + part_tokens > {start}"
    )
    first, last = parts.selectExpr("min(struct(*))", "max(struct(*))").first()
    predicate = "false"
    if first and start < end:
        offset_lower_bound = start - first.part_start - first.longest
        predicate = f"""(part > {first.part} OR part = {first.part} AND offset > {offset_lower_bound})
            AND (part < {last.part} OR part = {last.part} AND offset < {end - last.part_start})"""
    tokens = _with_start_offset(
        _table(spark, path, "tokens", _TOKENS_SCHEMA).where(predicate), parts
    )
    slice_start = f"greatest(start, {start})"
    length = f"least(start + n_tokens, {end}) - {slice_start}"
    ids = f"slice(ids, int({slice_start} - start) + 1, int({length})) AS ids"
    return tokens.where(f"{length} > 0").selectExpr(
        "doc_id", f"{slice_start} AS start", f"{length} AS n_tokens", ids
    )


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def _with_start_offset(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each document's global token offset. ``parts`` has one row per write task, so it is safe to broadcast."""
    joined = tokens.join(broadcast(parts), "part")
    return joined.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return this worker's encode function. The tokenizer and its word cache are reused across tasks."""
    # Each task has one core, but by default ``tokenizers`` starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    if not _supports_word_splitting(json.loads(definition)):
        return encode_texts
    # Byte-level tokens use one character per byte, so string length equals byte length.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        offsets, content = unpack_string_array(words)
        # ``tokenizers`` is faster on long inputs, so concatenate words wherever the pre-tokenizer will re-split them.
        is_boundary = np.append(_starts_word(content), False)[offsets] & (offsets > 0)
        chunks = to_string_array(offsets[~is_boundary], content).to_pylist()
        (encoding,) = tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return to_list_array(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets), ids
        )

    return WordCache(encode_words, _starts_word).encode


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer that always splits at the ``_starts_word`` boundaries."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and set(ByteLevel.alphabet()) <= set(definition["model"].get("vocab", ()))
        and all(_is_split_safe_token(token) for token in definition["added_tokens"])
    )


def _is_split_safe_token(token: dict) -> bool:
    """Return whether an added token matches the same way after the text is split into words."""
    has_boundary = _starts_word(
        np.frombuffer(token["content"].encode(), np.uint8)
    ).any()
    return token["content"].isascii() and not (
        has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
    )


def _starts_word(content: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: a space or line feed after non-whitespace, or punctuation after an ASCII letter."""
    starts = (content == ord(" ")) | (content == ord("\n"))
    starts[1:] &= content[:-1] > ord(" ")
    for length, lead_bytes in _WHITESPACE_LEAD_BYTES.items():
        for lead_byte in lead_bytes:
            starts[length:] &= content[:-length] != lead_byte
    punctuation_indices = np.flatnonzero(_ENDS_WORD[content[1:]]) + 1
    starts[punctuation_indices] = _IS_LETTER[content[punctuation_indices - 1]]
    return starts
