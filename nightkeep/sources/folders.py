"""Lightweight file operations on any file system accessible through the Hadoop configuration."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the path is a file or is missing."""
        if not self._files.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self, name: str) -> str:
        """Fingerprint a file or subfolder to detect added, removed or rewritten files."""
        if not self.has(name):
            return "absent"
        status = self._files.getFileStatus(self._new_path(self._path, name))
        if status.isFile():
            return f"{status.getLen()}-{status.getModificationTime()}"
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{self.uri}/{name}")
        digest_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return "-".join(map(str, digest_df.first()))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"another writer created {self.uri}/{name}")


class NewFolder(Folder):
    """A folder with a newly generated unique name. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> int:
        """Delete the folder recursively and return the number of bytes freed."""
        bytes_freed = self.n_bytes() if self._files.exists(self._path) else 0
        self._files.delete(self._path, True)
        return bytes_freed


class Journal:
    """An append-only log of JSON records in a folder, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Find the last record number by exponential search, as listing a large folder is slow."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def add(self, record: dict[str, Any]) -> int:
        """Append a record and return its sequence number."""
        seq_num = len(self) + 1
        self._folder.create_text(self._name(seq_num), json.dumps(record, default=str))
        return seq_num

    def newest_first(self) -> Iterator[tuple[int, dict[str, Any]]]:
        """Lazily yield (sequence number, record) pairs, newest first."""
        for seq_num in range(len(self), 0, -1):
            yield seq_num, json.loads(self._folder.read_text(self._name(seq_num)))

    @staticmethod
    def _name(seq_num: int) -> str:
        return f"{seq_num:010d}.json"
