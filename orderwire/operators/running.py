"""Running aggregates that scale to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderwire.operators.keyed import aggregate
from orderwire.sources.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreakers: Sequence[str] = (),
    **aggs: tuple[str, str],
) -> DataFrame:
    """Add aggregates over the strictly preceding rows with the same key. They are null for each key's first row.

    ``aggs`` maps each output column to ``(function, expression)``, where the function is "sum", "min" or "max".
    The ``order_by`` columns must be nearly unique within a key, with ``tiebreakers`` resolving the remaining ties.
    Tiebreakers are never sampled, so they may hold large values. To get the previous row, take the maximum of a
    struct that starts with the ``order_by`` columns.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned so that a hot
    key spans many partitions. Each (key, partition) is aggregated independently, seeded with one row that
    summarizes the key's preceding partitions. The partitions are materialized first because their bounds are sampled.
    """
    value_exprs = [f"{expr} AS _{name}" for name, (_, expr) in aggs.items()]
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    ).selectExpr("*", *value_exprs, "true AS _real")

    keys_sql = ", ".join(keys)
    partition_window = (
        f"PARTITION BY {keys_sql} ORDER BY _slice {_PRECEDING_ROWS_FRAME}"
    )
    seed_rows = (
        aggregate(
            partitioned,
            [*keys, "_slice"],
            *(f"{func}(_{name}) AS _{name}" for name, (func, _) in aggs.items()),
        )
        .selectExpr(
            *keys,
            "_slice",
            *(
                f"{func}(_{name}) OVER ({partition_window}) AS _{name}"
                for name, (func, _) in aggs.items()
            ),
        )
        .filter(" OR ".join(f"_{name} IS NOT NULL" for name in aggs))
    )

    order_sql = ", ".join([*order_by, *tiebreakers])
    row_window = f"PARTITION BY {keys_sql}, _slice ORDER BY _real NULLS FIRST, {order_sql} {_PRECEDING_ROWS_FRAME}"
    return (
        partitioned.unionByName(seed_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(
                f"{func}(_{name}) OVER ({row_window}) AS {name}"
                for name, (func, _) in aggs.items()
            ),
        )
        .filter("_real")
        .selectExpr(*df.columns, *aggs)
    )
