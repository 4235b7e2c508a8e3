"""Read downloaded files from the ``landed_files`` table or from a landing folder.

::

    kev/2025-09-17T1430/catalog.json
    epss/2025-09-16T1431/scores-2025-09-16.csv.gz      a date in the file name is the requested day
    nvd_api/2025-09-15T1432/page-1.json
    nvd_feed/2025-09-15T0500/year-2015.json.gz
    nvd_feed/2025-09-15T0500/year-2015.meta            the feed's manifest

Each second-level folder is one batch, named by its UTC fetch time. Any file may be gzipped. A file's ``url`` consists
of its source and name, which are stable across fetches. Downloaders should write each batch to a dot-prefixed folder
and rename it on completion, so that a partial batch is never loaded.

Both representations expose the same views, in order of increasing cost: ``names``, ``digests``, and the content, which
a folder returns as lines or JSON array chunks. Filters apply to file names, so excluded files are never opened. An
empty or corrupt download is treated as empty text, so its batch is rejected rather than partially loaded.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patchrank.functions.documents import parse_json_document, parse_json_array
from patchrank.functions.expressions import columns, sql_literal, is_in
from patchrank.functions.text import ISO_DATE, parse_iso_date, regex_replace
from patchrank.operators.relational import compute_once, look_up, union_all
from patchrank.sources.folders import Folder, as_pattern, scanned_files
from patchrank.sources.inputs import file_stream
from patchrank.sources.json_pieces import read_json_chunks
from patchrank.sources.lines import ROW_GROUP_BYTES, file_digests, numbered_lines
from patchrank.sources.scratch import materialize

LANDED_SOURCES = ("kev", "epss", "nvd_feed", "nvd_api")
# Hash of every input that can affect a file's validation result.
CONTENT_HASH_EXPR = "xxhash64(path, sha256, manifest, requested_day) AS content"

_METADATA_COLUMNS = ("path", "source", "fetched_at", "url", "requested_day")
_FILE_ROW_EXPRS = ("true AS is_file", "0 AS first")
_MANIFEST_SUFFIX = ".meta"
_PATH_DEPTH = 3
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Maps a document's top-level fields, other than its main array, to their SQL types.
Header = Mapping[str, str]


def with_digests(files: DataFrame) -> DataFrame:
    """Add ``sha256`` and ``bytes`` columns computed from ``text``."""
    return files.selectExpr(
        "*", "sha2(text, 256) AS sha256", "bigint(octet_length(text)) AS bytes"
    )


@dataclass(frozen=True)
class LandedRows:
    """Landed files stored as table rows, and therefore assumed to be small."""

    rows: DataFrame

    def where(self, condition: str) -> LandedRows:
        return LandedRows(self.rows.where(condition))

    def of_batches(self, fetch_times: Collection[datetime]) -> LandedRows:
        return self.where(is_in("fetched_at", fetch_times))

    def names(self) -> DataFrame:
        return self.rows.select(*_METADATA_COLUMNS)

    def digests(self) -> DataFrame:
        return with_digests(self.rows).drop("text")

    def json_lists(
        self, field: str, element_type: str, header: Header | None = None
    ) -> DataFrame:
        return _parse_json_chunks(
            with_digests(self.rows).selectExpr("*", *_FILE_ROW_EXPRS),
            field,
            element_type,
            header,
        )


@dataclass(frozen=True)
class LandedFolders:
    """Landed files of any size, stored in batch folders.

    ``folders`` maps each folder to its fetch time. ``flat_source`` is the source name for a standalone folder.
    """

    spark: SparkSession
    folders: Mapping[str, datetime]
    condition: str = "true"
    flat_source: str | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        landing: str,
        sources: Collection[str] = LANDED_SOURCES,
    ) -> LandedFolders:
        """Discover the batches for ``sources`` in a landing folder."""
        root = Folder(spark, landing)
        folders = {
            root / f"{source}/{name}": datetime.strptime(name, "%Y-%m-%dT%H%M")
            for source in filter(root.has, sources)
            for name in root.names(source)
            if not name.startswith((".", "_"))
        }
        return cls(spark, folders)

    @classmethod
    def flat(
        cls, spark: SparkSession, folder: str, source: str, fetched_at: datetime
    ) -> LandedFolders:
        """Treat an arbitrary folder as a single batch."""
        return cls(spark, {folder: fetched_at}, flat_source=source)

    def where(self, condition: str) -> LandedFolders:
        """Filter the files by a condition on the columns returned by ``names``."""
        return replace(self, condition=f"({self.condition}) AND ({condition})")

    def of_batches(self, fetch_times: Collection[datetime]) -> LandedFolders:
        """Select the batches fetched at the given times. Other batches are pruned before file listing."""
        return replace(
            self,
            folders={
                folder: time
                for folder, time in self.folders.items()
                if time in fetch_times
            },
        )

    def names(self) -> DataFrame:
        """Return ``(path, source, fetched_at, url, requested_day)`` for each file without opening it."""
        return self._chosen.select(*_METADATA_COLUMNS)

    def digests(self, head_lines: int = 0) -> DataFrame:
        """Return each file's metadata, ``manifest`` and ``file_digests`` columns."""
        return self._described(
            file_digests(self.spark, self._files, head_lines)
        ).fillna({"line_feeds": 0, "head": ""})

    def lines(self) -> DataFrame:
        """Return the ``numbered_lines`` of the files, which must be readable."""
        return numbered_lines(self.spark, self._patterns)

    def json_lists(
        self, field: str, element_type: str, header: Header | None = None
    ) -> DataFrame:
        """Parse the ``field`` array of each file in parallel, regardless of the number of files.

        Each file has one ``is_file`` row with its digests and array ``length`` (null unless the whole file is valid).
        Arrays from valid files are returned as ``elements`` chunks, each with its start index in ``first``. Both row
        types carry the file's ``header``, whether its fields appear before or after the array.
        """
        chunks = _parse_json_chunks(
            read_json_chunks(self.spark, self._files, field),
            field,
            element_type,
            header,
        )
        chunks = materialize(chunks, ROW_GROUP_BYTES)
        length_expr = "IF(count(length) = count(*) AND count(sha256) = 1, int(sum(length)), NULL) AS length"
        agg_exprs = ["max(sha256) AS sha256", "max(bytes) AS bytes", length_expr]
        shared_cols = list(_METADATA_COLUMNS)
        if header:
            header_exprs = (
                f"max_by(header.{name}, IF(header.{name} IS NULL, NULL, first)) AS {name}"
                for name in header
            )
            agg_exprs.append(f"struct({', '.join(header_exprs)}) AS header")
            shared_cols.append("header")
        files = materialize(
            self._described(chunks.groupBy("file").agg(*columns(*agg_exprs)))
        )
        valid_files = files.where("length > 0").select("file", *shared_cols)
        valid_chunks = look_up(
            chunks.select("file", "first", "elements"), valid_files, ["file"]
        )
        return union_all([files.selectExpr("*", *_FILE_ROW_EXPRS), valid_chunks]).drop(
            "file"
        )

    def arrived(self, micro_batch: DataFrame, refused: DataFrame) -> LandedFolders:
        """Select the files in a ``stream_landing`` micro-batch, plus empty files whose ``path`` is not in ``refused``.

        File streams skip empty files. Collecting the paths is safe, as Spark has already listed them on the driver.
        """
        non_empty, streamed = (
            self._named(files).select("path")
            for files in (
                self._index.selectExpr("_metadata.file_path AS file"),
                micro_batch,
            )
        )
        empty = self.names().join(
            non_empty.union(refused.select("path")), "path", "left_anti"
        )
        new_files = (
            self.names()
            .join(streamed, "path", "left_semi")
            .union(empty)
            .select("path", "fetched_at")
            .toArrow()
        )
        return self.of_batches(set(new_files["fetched_at"].to_pylist())).where(
            is_in("path", new_files["path"].to_pylist())
        )

    @cached_property
    def _index(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(self.folders))
        )

    @cached_property
    def _listing(self) -> list[str]:
        return scanned_files(self._index)

    @cached_property
    def _chosen(self) -> DataFrame:
        files = pyarrow.array(
            [file for file in self._listing if not file.endswith(_MANIFEST_SUFFIX)],
            pyarrow.string(),
        )
        return self._named(
            self.spark.createDataFrame(pyarrow.table({"file": files}))
        ).where(self.condition)

    @cached_property
    def _files(self) -> list[str]:
        return [row.file for row in self._chosen.select("file").collect()]

    @property
    def _patterns(self) -> list[str]:
        return list(
            self.folders
            if len(self._files) == len(self._listing)
            else map(as_pattern, self._files)
        )

    def _texts(self, patterns: list[str]) -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        return reader.text(patterns, wholetext=True).selectExpr(
            "_metadata.file_path AS file", "value AS text"
        )

    def _described(self, digests: DataFrame) -> DataFrame:
        """Join each selected file to its manifest and ``digests`` row. Files without a hash are treated as empty."""
        joined = self._chosen.join(digests, "file", "left").fillna({"bytes": 0})
        return self._with_manifests(
            joined.withColumn("sha256", expr("coalesce(sha256, sha2('', 256))"))
        )

    def _with_manifests(self, files: DataFrame) -> DataFrame:
        """Add ``manifest`` from a separate scan, small enough to broadcast and avoid shuffling file contents."""
        patterns = [
            as_pattern(file)
            for file in self._listing
            if file.endswith(_MANIFEST_SUFFIX)
        ]
        if not patterns:
            return files.withColumn("manifest", expr("string(NULL)"))
        stem = regex_replace("path", r"\.[^./]*\z", "")
        manifests = self._named(self._texts(patterns)).selectExpr(
            f"{stem} AS stem", "text AS manifest"
        )
        return (
            files.withColumn("stem", expr(stem))
            .join(manifests, "stem", "left")
            .drop("stem")
        )

    def _named(self, files: DataFrame) -> DataFrame:
        """Add the metadata columns derived from the URI in ``file``."""
        depth = _PATH_DEPTH
        source = "split_part(path, '/', 1)"
        fetched_at = (
            """to_timestamp_ntz(split_part(path, '/', 2), "yyyy-MM-dd'T'HHmm")"""
        )
        if self.flat_source:
            depth, source = 1, sql_literal(self.flat_source)
            fetched_at = sql_literal(max(self.folders.values(), default=datetime.min))
        path = regex_replace(
            f"url_decode(replace(substring_index(file, '/', -{depth}), '+', '%2B'))",
            r"\.gz\z",
            "",
        )
        name = "substring_index(path, '/', -1)"
        return files.withColumn("path", expr(path)).selectExpr(
            "*",
            f"{source} AS source",
            f"{fetched_at} AS fetched_at",
            f"{source} || '/' || {name} AS url",
            f"{parse_iso_date(f'regexp_extract({name}, {sql_literal(ISO_DATE)}, 0)')} AS requested_day",
        )


Landed = LandedRows | LandedFolders


def landing_folder(spark: SparkSession, data_dir: str | None) -> str | None:
    """Return ``<data_dir>/landing`` if it exists. It takes precedence over the ``landed_files`` table."""
    return (
        f"{data_dir}/landing"
        if data_dir and Folder(spark, data_dir).has("landing")
        else None
    )


def stream_landing(
    spark: SparkSession,
    landing: str,
    sources: Collection[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream that emits each new ``file`` URI for ``sources`` once, without opening the file."""
    reader = file_stream(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    stream = reader.option("recursiveFileLookup", True).load(
        f"{landing}/{{{','.join(sources)}}}"
    )
    return stream.selectExpr("_metadata.file_path AS file")


def _parse_json_chunks(
    pieces: DataFrame, field: str, element_type: str, header: Header | None
) -> DataFrame:
    parse_exprs = {"elements": parse_json_array("text", field, element_type)}
    if header:
        fields = ", ".join(f"{name}: {data_type}" for name, data_type in header.items())
        is_first_or_last = "first = 0 OR bytes IS NOT NULL"
        parse_exprs["header"] = (
            f"IF({is_first_or_last}, {parse_json_document('text', f'STRUCT<{fields}>')}, NULL)"
        )
    return compute_once(pieces, **parse_exprs).selectExpr(
        "* EXCEPT (text)", "array_size(elements) AS length"
    )
