"""DuckDB reference queries for validating job results without Spark.

Each statement is stored in the ``sql`` directory of its job's package and reads the input tables by name. Jobs that
read XML have no reference query because DuckDB cannot parse XML.
"""

from pathlib import Path


def get_duckdb_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name. They assume each job's default parameters."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
