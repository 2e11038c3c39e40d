"""Basic file operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper for ``location``. Only deletes folders whose names it generated."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_suffixes: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return sorted(status.getPath().toString() for status in statuses or ())

    def first_bytes(self, path: str, max_bytes: int = 1 << 16) -> bytes:
        """Read the first decompressed bytes of a file, or of a non-empty data file in a folder."""
        factory_cls = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec_factory = factory_cls(self._hadoop.getConf())
        statuses = self._hadoop.listStatus(self._path(path))
        for index in range(len(statuses)):
            status = statuses[index]
            if (
                status.isFile()
                and status.getLen()
                and status.getPath().getName()[0] not in "_."
            ):
                codec = codec_factory.getCodec(status.getPath())
                raw_stream = self._hadoop.open(status.getPath())
                with closing(
                    codec.createInputStream(raw_stream) if codec else raw_stream
                ) as stream:
                    return bytes(stream.readNBytes(max_bytes))
        return b""

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder name and register it as owned by this instance."""
        self._own_suffixes.add(suffix := uuid.uuid4().hex)
        return f"{prefix}-{suffix}"

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder if this instance generated its name; return whether it was deleted."""
        is_owned = folder.rpartition("-")[2] in self._own_suffixes
        return is_owned and self._hadoop.delete(self._path(folder), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder in ``parent`` and delete it when the context exits."""
        temp_path = f"{parent}/{self.new_name('_work')}"
        self.make_folder(temp_path)
        try:
            yield temp_path
        finally:
            self.remove_if_own(temp_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            return
        # A concurrent job may have created the target between the check and the rename.
        if self.exists(target):
            raise FileExistsError(target)
        raise OSError(f"Could not move {source} to {target}.")

    def read_text(self, path: str) -> str:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return stream.readAllBytes().decode("utf-8")

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode("utf-8"))
        self.move(temp_path, path)
