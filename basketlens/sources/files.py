"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoragePath:
    """A file or directory, addressed by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def create(self, text: str = "") -> None:
        """Create a small text file. Raises if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> bool:
        """Rename the file so that it appears atomically at ``target``. Return False if ``target`` already exists."""
        self._files.mkdirs(target._path.getParent())
        return not target.exists() and self._files.rename(self._path, target._path)

    def read(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(StoragePath):
    """A directory created by this application, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self._files.mkdirs(self._path)
        self.uri = uri

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all files at or under a path, without reading their contents."""
    if not StoragePath(spark, path).exists():
        return ""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return fingerprint_table(files_df.select("path", "length", "modificationTime"))


def fingerprint_table(df: DataFrame) -> str:
    """Return an order-independent hash of a DataFrame's rows."""
    return str(df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))).first()[0])
