"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._codecs = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def subfolders(self, name: str = ".") -> list[str]:
        """List the names of the subdirectories of ``name``."""
        children = self._files.listStatus(self._child(name))
        return [child.getPath().getName() for child in children if child.isDirectory()]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def peek(self, name: str, size: int = 1 << 16) -> bytes:
        """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
        path = self._child(name)
        stream = self._files.open(path)
        codec = self._codecs(self._files.getConf()).getCodec(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically via a rename. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _child(self, name: str):
        return self._new_path(self._root, name)
