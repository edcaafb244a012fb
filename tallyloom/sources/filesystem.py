"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, resolved against the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file, decompressing it if needed."""
        jvm = self._spark._jvm
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        )
        stream = self._system.open(self._path)
        try:
            if codec := codec_factory.getCodec(self._path):
                stream = codec.createInputStream(stream)
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            yield from iter(reader.readLine, None)
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(StoragePath):
    """A new folder with a random name under `parent`, deleted when the application exits.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tallyloom-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
