"""File utilities built on the Hadoop FileSystem API, supporting any location Spark can write to."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def make(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))
        return self

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, if any."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self / name)

    def join(
        self, name: str, parts: Sequence[str], header: bytes = b"", footer: bytes = b""
    ) -> None:
        """Concatenate ``parts`` into a new file by streaming. ``header`` replaces the first ``len(header)`` bytes."""
        with closing(
            self._without_checksums().create(self._at(name), False)
        ) as output_stream:
            output_stream.write(header)
            for index, part in enumerate(filter(self.size, parts)):
                with closing(self._files.open(self._at(part))) as input_stream:
                    input_stream.seek(0 if index else len(header))
                    input_stream.transferTo(output_stream)
            output_stream.write(footer)

    def put(self, name: str, temp_path: str) -> None:
        """Atomically replace the named file with the one that ``join`` wrote at ``temp_path``."""
        if self.uri.startswith("file:"):
            if not self._without_checksums().rename(
                self._hadoop_path(temp_path), self._at(name)
            ):
                raise OSError(f"cannot replace {self / name}")
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._hadoop_path(temp_path), self._at(name), overwrite)

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _without_checksums(self):
        """Bypass Hadoop's local checksum sidecar files, since two files cannot be replaced atomically."""
        checksummed = self.spark._jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(
            self._files
        )
        return self._files.getRawFileSystem() if checksummed else self._files


class ManagedFolder(Folder):
    """A subfolder with a unique random name. It holds no unrelated data, so only this type supports deletion."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "patchrank-"
    ) -> None:
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or a path within it."""
        self._files.delete(self._at(subpath), True)


def scanned_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file URIs, including empty files, formatted as in ``_metadata.file_path``."""
    # Fetch all names in one Py4J call; ``inputFiles`` would make two calls per file.
    to_json = (
        df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString
    )
    return [
        name.replace(":///", ":/", 1)
        for name in json.loads(to_json(df._jdf.inputFiles()))
    ]


def as_pattern(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so that Spark readers match only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
