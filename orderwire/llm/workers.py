"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The normalized document text used by every operator: null becomes empty, and invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"
# Identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = "named_struct('doc_id', CAST(doc_id AS long), 'variant', xxhash64(coalesce(text, '')))"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[pa.Array | np.ndarray | list]


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only doc_id, text and ``extra_exprs``, to avoid name collisions with other input columns."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def enable_shuffle_cleanup(spark: SparkSession) -> bool:
    """Enable shuffle file cleanup after each query. If it is already configured, change nothing and return False.

    Useful for a pipeline whose steps each write their result, where shuffle files would otherwise accumulate.
    """
    was_unset = spark.conf.get(_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(_CLEANUP_SETTING, "true")
    return was_unset


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Apply ``enable_shuffle_cleanup`` for the duration of a ``with`` block."""
    was_unset = enable_shuffle_cleanup(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_CLEANUP_SETTING)


def once_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result for all tasks of a stage.

    ``factory`` is broadcast together with its closure, which must therefore be of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create():
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["result"]

    return get_or_create


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, which are cast to ``schema``.

    Batches are limited to 8 MB unless the session sets a size, because text expands severalfold during processing.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` in their ``text`` column. Individual texts are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    target_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``slice_text_batches``."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches, target_bytes)), schema
    )
