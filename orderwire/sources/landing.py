"""Read tables from the input directory, where each is a file or directory named ``<table>.<format>``.

A table directory may have any layout. If it is partitioned consistently, as in ``bodies.parquet/day=2024-03-01``,
Spark applies partition pruning. Partition columns are not part of the table unless its schema declares them.
"""

from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators.keyed import aggregate
from orderwire.sources.files import HadoopPath, escape_glob
from orderwire.sources.schemas import INPUT_TABLES, schema_of
from orderwire.sources.scratch import materialize

FORMATS = ("parquet", "orc", "json")

_LANDED_AT = "unix_seconds(_metadata.file_modification_time)"


def _detect_format(spark: SparkSession, input_dir: str, table: str) -> str:
    for file_format in FORMATS:
        if HadoopPath(spark, f"{input_dir}/{table}.{file_format}").exists():
            return file_format
    raise FileNotFoundError(f"No {table}.{{{','.join(FORMATS)}}} in {input_dir}")


def _get_partition_columns(file: str) -> tuple[str | None, ...]:
    """Return the partition column for each parent directory of ``file``, or None for a non-partition directory."""
    return tuple(
        unquote(segment.partition("=")[0]) if "=" in segment else None
        for segment in file.split("/")[:-1]
    )


class LandingSnapshot:
    """A snapshot of an input table's files, read with its declared schema. JSON records must match that schema."""

    def __init__(self, spark: SparkSession, input_dir: str, table: str):
        self._spark = spark
        self._table = INPUT_TABLES[table]
        self._names = schema_of(table).names
        self._format = _detect_format(spark, input_dir, table)
        self._root = f"{input_dir}/{table}.{self._format}"
        self._is_lone_file = HadoopPath(spark, self._root).is_file()
        self._unpartitioned = self._load(spark.read, self._root, ())

    @cached_property
    def files(self) -> list[str]:
        """File paths relative to the table root.

        A single-file raw table can only grow by being overwritten, so each version is treated as a new file.
        """
        if self._is_lone_file:
            return [
                HadoopPath(self._spark, self._root).version() if self._table.raw else ""
            ]
        prefix = HadoopPath(self._spark, self._root).absolute() + "/"
        return sorted(
            unquote(urlsplit(file).path).removeprefix(prefix)
            for file in self._unpartitioned.inputFiles()
        )

    @cached_property
    def partition_columns(self) -> tuple[str, ...]:
        """The partition columns, if all files share the same partition layout."""
        layouts = set(map(_get_partition_columns, self.files))
        if len(layouts) == 1 and None not in (columns := next(iter(layouts))):
            return columns
        if declared_columns := set(self._names).intersection(
            name for columns in layouts for name in columns
        ):
            raise ValueError(
                f"Only some files in {self._root} are partitioned by {', '.join(sorted(declared_columns))}"
            )
        return ()

    def rows(
        self, files: list[str] | None = None, where: str | None = None
    ) -> DataFrame:
        """Read ``files`` (all by default). The ``where`` predicate may reference partition columns as strings."""
        df = self._scan(files).filter(where) if where else self._scan(files)
        return df.selectExpr(*self._names) if self.partition_columns else df

    def located(self, files: list[str] | None = None) -> DataFrame:
        """Like ``rows``, with location columns for later lookup: ``landing`` (partition, if any) and ``landed_at``."""
        return self._locate(self._scan(files))

    def located_at(self, locations: DataFrame) -> DataFrame:
        """Read ``located`` rows from the partitions in ``locations``, skipping files older than its earliest entry.

        Uses dynamic partition pruning, which broadcasts at most one row per partition.
        """
        partitions = materialize(
            aggregate(
                locations,
                ["landing"],
                "count(*) AS places",
                "min(landed_at) AS landed_at",
            )
        )
        min_landed_at, all_partitioned = partitions.selectExpr(
            "min(landed_at)", "bool_and(landing IS NOT NULL)"
        ).first()
        df = self._locate(
            self._whole.filter(
                "false" if min_landed_at is None else f"{_LANDED_AT} >= {min_landed_at}"
            )
        )
        if not (all_partitioned and self.partition_columns):
            return df
        return df.join(
            partitions.filter("places > 0").hint("broadcast"), "landing", "left_semi"
        ).selectExpr(*df.columns)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream ``located`` rows from existing and newly arriving files, oldest first."""
        parent_dir, _, name = self._root.rpartition("/")
        # The file stream source requires a directory or glob, so wrap a single file in a glob that matches only it.
        path = f"{parent_dir}/{{{name}}}" if self._is_lone_file else self._root
        # With the default maxFileAge, Spark skips files more than a week older than the newest one.
        options = {"maxFileAge": "36500d"} | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        return self._locate(
            self._load(self._spark.readStream, path, self.partition_columns, **options)
        )

    @cached_property
    def _whole(self) -> DataFrame:
        if not self.partition_columns:
            return self._unpartitioned
        return self._load(self._spark.read, self._root, self.partition_columns)

    def _scan(self, files: list[str] | None) -> DataFrame:
        if files is None:
            return self._whole
        if not files:
            return self._whole.filter("false")
        if len(files) == len(self.files) and not self.partition_columns:
            return self._unpartitioned
        paths = [f"{self._root}/{escape_glob(file)}" for file in files]
        return self._load(self._spark.read, paths, self.partition_columns)

    def _load(
        self,
        reader,
        paths: str | list[str],
        partition_columns: tuple[str, ...],
        **options,
    ) -> DataFrame:
        extra_fields = [
            f"`{name}` STRING" for name in partition_columns if name not in self._names
        ]
        options |= (
            {"basePath": self._root}
            if partition_columns
            else {"recursiveFileLookup": True}
        )
        return reader.load(
            paths,
            self._format,
            ", ".join([self._table.columns, *extra_fields]),
            mode="FAILFAST",
            **options,
        )

    def _locate(self, df: DataFrame) -> DataFrame:
        partition_values = ", ".join(
            f"string(`{name}`)" for name in self.partition_columns
        )
        landing_expr = (
            f"concat_ws('/', {partition_values})"
            if partition_values
            else "string(NULL)"
        )
        return df.selectExpr(
            *self._names, f"{landing_expr} AS landing", f"{_LANDED_AT} AS landed_at"
        )
