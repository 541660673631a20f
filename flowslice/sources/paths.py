"""Path utilities for the file system configured in the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A minimal ``pathlib``-style wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{child}")

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, using the default file system if needed."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those Spark treats as hidden."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(str(target))
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Atomically create a small text file."""
        parent = self._location.rpartition("/")[0] or "."
        temp_path = StoragePath(self._spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        file_system, path = temp_path._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path
