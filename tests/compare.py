"""Helpers for comparing DataFrames with expected rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Output columns that the brute-force implementations leave unspecified; other tests check their invariants.
UNCHECKED_COLUMNS = {
    "ingest_events": ["event_raw"],
    "stream_ingest_events": ["event_raw"],
    "write_change_notes": ["note_id"],
    "create_goods_receipts": ["receipt_id"],
    "goods_receipt_lines": ["receipt_line_id"],
    "export_order_messages": ["xml"],
    "run_exchange_cycle": ["xml"],
    "revise_orders": ["order_id"],
    "revise_order_lines": ["line_id"],
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def strip_timezone(value):
    """Remove the time zone from a datetime; return other values unchanged."""
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def run_duckdb(statement: str, data_dir: str):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection.execute(statement)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value * 1.000000123:.10g}")
    if isinstance(value, dict):
        return tuple(value.items())
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets. Floats are scaled slightly to avoid rounding ties, then
    compared to ten significant digits."""
    actual, expected = (
        Counter(
            tuple(map(_to_comparable, row))
            for row in (collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        )
        for rows in (actual, expected)
    )
    unexpected = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, e.g. {unexpected[:3]}\n{len(missing)} missing rows, e.g. {missing[:3]}"


def assert_business_tables(warehouse, world) -> None:
    """Assert that the warehouse's orders, order lines and registry match the reference ``World`` in every column."""
    for table in "purchase_orders", "order_lines", "registry":
        assert_same_rows(
            warehouse.read(table),
            [tuple(vars(row).values()) for row in getattr(world, table)],
        )
