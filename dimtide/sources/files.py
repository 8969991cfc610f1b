"""File operations missing from the DataFrame API, on any file system Spark is configured for."""

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted, fully qualified paths of this folder's entries."""
        folder = self.qualified()
        entries = self._files.listStatus(self._path)
        return sorted(f"{folder}/{entry.getPath().getName()}" for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. The file must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def rename_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
