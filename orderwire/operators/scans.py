"""Optimizations based on a DataFrame's input size. They affect the query plan, never the result."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderwire.sources.files import estimate_input_bytes

Transform = Callable[[DataFrame], DataFrame]

# Below this size, shuffling the input costs more than parsing it.
MIN_BYTES_TO_REPARTITION = 2**18


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def is_large(df: DataFrame) -> bool:
    """Return whether the input files exceed one scan partition, so that pruning them is worth an extra job."""
    return estimate_input_bytes(df) > _get_sql_conf(df).filesMaxPartitionBytes()


def fills_cluster(df: DataFrame) -> bool:
    """Return whether the input files are large enough to give every core a full split."""
    return estimate_input_bytes(df) >= _get_sql_conf(
        df
    ).filesMaxPartitionBytes() * _get_default_parallelism(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files fit within the session's broadcast join threshold."""
    return estimate_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def _leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether the input is worth parallelizing but has too few files for a scan to use most cores."""
    if (
        df.isStreaming
        or fills_cluster(df)
        or estimate_input_bytes(df) < MIN_BYTES_TO_REPARTITION
    ):
        return False
    return len(df.inputFiles()) < _get_default_parallelism(df) / 2


def repartition_if_needed(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition raw rows before parsing if scanning ``df`` (or ``like``, when given) would leave cores idle."""
    return (
        df.repartition(_get_default_parallelism(df))
        if _leaves_cores_idle(df if like is None else like)
        else df
    )


def parse_and_deduplicate(
    df: DataFrame, keys: Sequence[str], parse: Transform
) -> DataFrame:
    """Apply an expensive row-wise ``parse`` to raw rows and deduplicate by ``keys``.

    Large inputs are parsed first, so that only the narrow results are shuffled. Small inputs are
    deduplicated first, because that shuffle also distributes the parsing across all cores.
    """
    if fills_cluster(df):
        return parse(df).dropDuplicates(list(keys))
    return parse(df.dropDuplicates(list(keys)))
