"""Read and write Parquet directories bucketed by a key, so that a join on that key shuffles only the other side.

Spark stores bucketing metadata in its catalog, so the directories are temporarily registered as an external table
while writing or planning a read. Dropping that table does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import quote


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"orderwire_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Deduplicate ``df`` and write it to the new directory ``path``, with one sorted file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.repartition(num_buckets, key).distinct().write
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, paths: list[str], schema_ddl: str, key: str, num_buckets: int
) -> DataFrame:
    """Read sibling directories, written by ``write_bucketed`` with the same ``num_buckets``, as one bucketed table."""
    parent_dirs, _, dir_names = zip(*(path.rpartition("/") for path in paths))
    location = quote(f"{parent_dirs[0]}/{{{','.join(dir_names)}}}")
    with _temp_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {location}"
        )
        return spark.table(table_name)
