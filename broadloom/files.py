"""Utilities for file listings and small marker files on any file system Spark is configured to access."""

import re

from pyspark.sql import SparkSession


def escaped(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def fingerprint_files(spark: SparkSession, patterns: list[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``patterns`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(patterns)
    )
    digest_sql = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.selectExpr(f"concat_ws(':', count(1), {digest_sql})").first()[0]


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted URIs that match ``pattern``."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def make_temporary_folder(self, path: str) -> str:
        """Create a directory that is deleted on application exit and return its URI. It must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))
        return self.qualified(path)

    def move(self, source: str, target: str) -> None:
        """Rename a directory to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, path: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in this run."""
        self._system.delete(self._path(path), True)
