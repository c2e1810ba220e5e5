"""File utilities built on the Hadoop FileSystem API, using the cluster's credentials."""

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from shelfwatch.session import hadoop_path

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "abfs", "abfss")


def to_exact_glob(path: str) -> str:
    """Return a glob pattern that matches only ``path``.

    The streaming file source rejects a path to a single file or a missing directory, but accepts
    a glob.
    """
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A file or directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path, self._files = hadoop_path(spark, path)

    def qualified(self) -> str:
        """Return the path with its scheme and authority, so it resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the :meth:`qualified` path with spaces and special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> Iterator[str]:
        """Yield the directory's entry names, a file's own name, or nothing for a missing path."""
        for status in self._files.listStatus(self._path) if self.exists() else ():
            yield status.getPath().getName()

    def folder_times(self, names: Iterable[str]) -> dict[str, int]:
        """Return the modification time of each named subdirectory that exists.

        This is when a file was last added or removed. Object stores don't track it, so they give 0.
        """
        if not self.exists():
            return {}
        has_dir_mtime = self._files.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES
        paths = {name: self._path.suffix(f"/{name}") for name in names}
        return {
            name: (
                self._files.getFileStatus(path).getModificationTime()
                if has_dir_mtime
                else 0
            )
            for name, path in paths.items()
            if self._files.exists(path)
        }

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        self.replace_bytes(text.encode())

    def replace_bytes(self, content: bytes) -> None:
        """Atomically create or overwrite the file, so readers see either the old or new content.

        Object store writes are already atomic. Elsewhere a temp file is renamed over the target.
        """
        scheme = self._files.getUri().getScheme()
        # The raw file system writes no checksum sidecar file, which would need a separate rename.
        fs = self._files.getRawFileSystem() if scheme == "file" else self._files
        use_rename = scheme in _ATOMIC_RENAME_SCHEMES
        write_path = (
            self._path.suffix(f".{uuid.uuid4().hex}.draft")
            if use_rename
            else self._path
        )
        stream = fs.create(write_path, True)
        stream.write(content)
        stream.close()
        if use_rename and not fs.rename(write_path, self._path):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            rename_options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            file_context.rename(write_path, self._path, rename_options)
