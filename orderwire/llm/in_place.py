"""Read a materialized table directly from tasks, to avoid shuffling a copy to every task that needs it."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame


def open_parquet_file(uri: str) -> pq.ParquetFile:
    """Open a file returned by ``files_for_tasks`` for reading in batches."""
    file_system, path = FileSystem.from_uri(uri)
    return pq.ParquetFile(path, filesystem=file_system, buffer_size=2**20)


def files_for_tasks(table: DataFrame) -> list[str]:
    """Return the file URIs of a materialized ``table``, or an empty list if PyArrow cannot access its storage."""
    files = table.inputFiles()
    try:
        for uri in files[:1]:
            open_parquet_file(uri).close()
    except (OSError, pa.ArrowException):
        return []
    return files
