"""Jobs for exchanging rows with external systems and compacting warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators.keyed import aggregate
from orderwire.plans.queue import upsert_inbox_rows
from orderwire.sources.landing import LandingSnapshot
from orderwire.sources.schemas import INPUT_TABLES, TABLES
from orderwire.sources.warehouse import Warehouse


def read_table(
    spark: SparkSession, input_dir: str, output_dir: str, *, table: str
) -> DataFrame:
    """Return the current rows of a table."""
    return Warehouse(spark, input_dir, output_dir).read(table)


def merge_into_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    table: str,
    changes_dir: str,
) -> DataFrame:
    """Upsert rows by key, such as new orders or mailboxes, and return the upserted rows.

    Once a job has written a table, its copy in the input directory is only the initial state. Use this job to load
    later changes from the ordering system. ``changes_dir`` has the same layout as the input directory.
    """
    if table not in INPUT_TABLES or not INPUT_TABLES[table].key:
        raise ValueError(f"{table} is not an input table with a key")
    changes = LandingSnapshot(spark, str(changes_dir), table).rows()
    if (
        not aggregate(changes, INPUT_TABLES[table].key, "count(*) AS rows")
        .filter("rows > 1")
        .isEmpty()
    ):
        raise ValueError(f"The changes to {table} have several rows for one key")
    with Warehouse(spark, input_dir, output_dir).transaction(
        f"merge into {table}"
    ) as transaction:
        if table == "inbox":
            upsert_inbox_rows(transaction, changes)
        else:
            transaction.upsert(table, changes)
    return changes


def rewrite_table(
    spark: SparkSession, input_dir: str, output_dir: str, *, table: str
) -> DataFrame:
    """Compact the small files that a table has accumulated over many commits.

    A large table stays partitioned by day. Its index is rebuilt with one bucket per cluster core.
    """
    if TABLES[table].raw:
        raise ValueError(f"{table} holds raw payloads, which stay where they landed")
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction(f"rewrite {table}") as transaction:
        for name in (table, *TABLES[table].includes):
            transaction.rewrite(name)
    return warehouse.read(table)
