"""A minimal Hadoop FileSystem wrapper that works on any storage Spark can access."""

import threading
import uuid

from pyspark.sql import SparkSession

# Rename can overwrite a file on a local file system, so serialize the existence check and rename across threads.
_PUBLISH_LOCK = threading.Lock()


class Folder:
    """A directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the entry ``name`` in it, exists."""
        return self._store.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it doesn't exist."""
        return (
            [entry.getPath().getName() for entry in self._store.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._store.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a small file, overwriting it if it exists."""
        stream = self._store.create(self._new_path(self._path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, or raise ``FileExistsError`` if it already exists."""
        self.write_text(temp_name := f".{uuid.uuid4().hex}.draft", text)
        temp_path = self._new_path(self._path, temp_name)
        with _PUBLISH_LOCK:
            if not self.exists(name) and self._store.rename(
                temp_path, self._new_path(self._path, name)
            ):
                return
        self._store.delete(temp_path, False)
        if self.exists(name):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by another job"
            )
        raise OSError(f"{self._path.toString()}/{name} could not be written")
