"""Helpers for running NumPy and Arrow code on size-bounded slices inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import patchrank
from patchrank.sources.folders import Folder
from patchrank.sources.scratch import get_scratch_root

# Document text sanitized for Arrow: nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"
# 128-bit hash of the text, used as a join and grouping key.
TEXT_DIGEST = "unhex(left(sha2(coalesce(text, ''), 256), 32))"

DEFAULT_SLICE_SIZE = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and set an Arrow batch size limit if none is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_path = Path(patchrank.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark already distributes.
    if package_path.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_path.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_path.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, get_scratch_root(spark))
        archive_name = f"patchrank-{uuid4().hex}.zip"
        folder.create(archive_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder / archive_name)
    _prepared_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    input_expr: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of the values of ``input_expr``.

    Only ``input_expr`` is sent to the Python workers. The result is expanded with a generator expression so that
    predicate pushdown of a downstream filter does not evaluate the UDF twice.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def to_struct_array(results: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(output_schema)
    def compute_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(compute(chunk))
                for chunk in iter_slices(values, slice_size)
            ]
        )

    return df.drop(*output_schema.names).select(
        "*", inline(array(compute_in_slices(expr(input_expr))))
    )


def iter_slices(values: pa.Array, size: int = DEFAULT_SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole rows, each with at most ``size`` bytes or elements excluding its last row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    slice_starts = np.unique(row_offsets // size, return_index=True)[1].tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(values)]):
        yield values.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(
    lists: pa.ListArray, fill_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of numeric lists. Null lists become empty; null elements become ``fill_value``."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return (
        lengths_to_offsets(lengths.to_numpy()),
        lists.flatten().fill_null(fill_value).to_numpy(),
    )


def unpack_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_string_array(offsets: np.ndarray, content: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from offsets and UTF-8 bytes. Inverse of ``unpack_string_array``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
