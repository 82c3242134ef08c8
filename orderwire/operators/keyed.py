"""Aggregation and join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_PARTITIONS = 2**30


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def aggregate_as_scalar(df: DataFrame, agg_expr: str) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in another DataFrame."""
    return df.selectExpr(agg_expr).scalar()


def _pick_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: str, agg_exprs: tuple
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    aggregated = aggregate(
        df,
        keys,
        f"{agg_func}(struct({value_columns}), struct({order_by})) AS _row",
        *agg_exprs,
    )
    return aggregated.selectExpr("* EXCEPT (_row)", "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Return each key's first row by the comma-separated ``order_by`` (nulls first), plus any extra aggregates."""
    return _pick_per_key("min_by", df, keys, order_by, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *agg_exprs: str
) -> DataFrame:
    """Return each key's last row by the comma-separated ``order_by`` (nulls first), plus any extra aggregates."""
    return _pick_per_key("max_by", df, keys, order_by, agg_exprs)


def enable_skew_join(df: DataFrame) -> DataFrame:
    """Allow adaptive query execution (AQE) to split skewed partitions in a join with ``df``.

    AQE does so only if both sides come directly from a shuffle. An aggregate on the join key already has the
    required partitioning, so no shuffle is added and skew handling is disabled. Coalescing to more partitions
    than exist moves no data but makes the planner discard that output partitioning.
    """
    return df.coalesce(_MAX_PARTITIONS)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to ``lookup_df``, which has one row per key.

    There is no broadcast hint: Spark broadcasts the lookup table only if its size is under the session's threshold.
    """
    return df.join(enable_skew_join(lookup_df), list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key occurs at least once in ``other``. Null keys never match."""
    return lookup(df, other.selectExpr(*keys).distinct(), keys, "left_semi")


def lookup_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, but with null-safe equality on the join keys."""
    key_columns = ", ".join(keys)
    keyed_lookup = enable_skew_join(
        lookup_df.selectExpr(
            f"struct({key_columns}) AS _key", f"* EXCEPT ({key_columns})"
        )
    )
    return df.join(keyed_lookup, F.expr(f"struct({key_columns}) = _key"), how).drop(
        "_key"
    )
