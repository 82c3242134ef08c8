"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning for each consumer, and gives Spark accurate
size statistics for deciding whether to broadcast it.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderwire.sources.files import HadoopPath, estimate_input_bytes

# For persistent tables and large results. Ids, JSON and XML compress to about half their size with Snappy.
HIGH_COMPRESSION_CODEC = "zstd"

_INPUT_BYTES_PER_FILE = 2**23
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_scoped_scratch_paths: ContextVar[list[HadoopPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderwire-")
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/orderwire-{purpose}-{uuid4().hex}"


def _limit_output_files(rows: DataFrame) -> DataFrame:
    """Repartition results of small inputs to avoid writing one tiny file per shuffle partition.

    This is only needed when AQE partition coalescing is disabled. Each file costs a round trip to shared storage
    and inflates the size estimate used for broadcast decisions.
    """
    conf = rows.sparkSession.conf
    if all(conf.get(key) == "true" for key in _AQE_COALESCE_SETTINGS):
        return rows
    num_files = estimate_input_bytes(rows) // _INPUT_BYTES_PER_FILE + 2
    return (
        rows.repartition(num_files)
        if num_files < int(conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def _write(
    rows: DataFrame, spark: SparkSession, codec: str | None = None
) -> tuple[DataFrame, HadoopPath]:
    path = new_scratch_path(spark, "scratch")
    _limit_output_files(rows).write.parquet(path, compression=codec)
    scratch_dir = HadoopPath(spark, path)
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is None:
        scratch_dir.file_system.deleteOnExit(scratch_dir.path)
    else:
        scoped_paths.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(path), scratch_dir


def _remove_folders(paths: list[HadoopPath]) -> None:
    for path in paths:
        path.remove()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch space and read them back to truncate lineage, using the ``reader`` session if given.

    The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    return _write(rows, reader or rows.sparkSession, codec)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created in this scope, so loops do not accumulate them."""
    scoped_paths: list[HadoopPath] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        _remove_folders(scoped_paths)


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then immediately delete its materialized intermediate results."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


def iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], pending_condition: str
) -> DataFrame:
    """Apply ``step`` to ``rows`` repeatedly until no result row matches ``pending_condition``, and return the result.

    Each iteration is materialized, and its files are deleted once the next iteration has been written.
    """
    previous_dirs: list[HadoopPath] = []
    while True:
        rows, scratch_dir = _write(step(rows), rows.sparkSession)
        _remove_folders(previous_dirs)
        previous_dirs = [scratch_dir]
        if rows.filter(pending_condition).isEmpty():
            return rows
