"""File operations that the DataFrame API lacks, on whichever file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class StagingFolder:
    """A staging subfolder yielded by `Folder.draft_folder`."""

    name: str
    path: str
    keep: bool = False


class Folder:
    """A path on a Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._location).toString()

    def contains(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it doesn't exist."""
        if not self._system.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def file_count(self) -> int:
        """Count the files under the path, recursively."""
        return self._system.getContentSummary(self._location).getFileCount()

    def size_bytes(self) -> int:
        """Return the total size of all files under the path, or 0 if the literal path doesn't exist (e.g. a glob)."""
        return (
            self._system.getContentSummary(self._location).getLength()
            if self._system.exists(self._location)
            else 0
        )

    def copy_to(self, target: "Folder") -> None:
        """Copy recursively to `target`, which must not exist yet."""
        delete_source = overwrite = False
        copy_args = self._system, self._location, target._system, target._location
        self._hadoop.FileUtil.copy(
            *copy_args, delete_source, overwrite, self._system.getConf()
        )

    def read_file(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small file. Raises FileExistsError instead of overwriting an existing one."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.contains(name) or not self._system.rename(temp_path, self._entry(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def draft_folder(self, prefix: str) -> Iterator[StagingFolder]:
        """Yield a uniquely named staging subfolder. It is deleted on exit unless its `keep` flag is set."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        staging = StagingFolder(name, f"{self.path}/{name}")
        try:
            yield staging
        finally:
            if not staging.keep:
                self._system.delete(self._entry(name), True)
