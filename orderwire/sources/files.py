"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``. A source of unknown size is treated as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class HadoopPath:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically across Spark components."""
        return self.file_system.makeQualified(self.path).toString()

    def absolute(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self.file_system.makeQualified(self.path).toUri().getPath()

    def version(self) -> str:
        """Return a fingerprint of the file's size and modification time, used to detect replacement."""
        status = self.file_system.getFileStatus(self.path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def folders(self) -> list[str]:
        """List the names of the immediate subdirectories."""
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
            if status.isDirectory()
        ]

    def has_parquet_rows(self) -> bool:
        """Return whether this directory has any rows. An empty write leaves at most one file, with no row groups."""
        statuses = self.file_system.globStatus(self._new_path(self.path, "[^_.]*"))
        if len(statuses) != 1 or statuses[0].isDirectory():
            return len(statuses) > 0
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            not reader.readFooter(self.file_system.getConf(), statuses[0])
            .getBlocks()
            .isEmpty()
        )

    def remove(self) -> None:
        self.file_system.delete(self.path, True)

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        self._create(self.path, text)

    def publish_text(self, text: str) -> None:
        """Like ``write_text``, but atomic, so readers never see a partial file."""
        temp_path = self._new_path(self.path.getParent(), f".draft-{uuid4().hex}")
        self._create(temp_path, text)
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise FileExistsError(f"{self.path.toString()} was written by another job")

    def _create(self, path, text: str) -> None:
        stream = self.file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
