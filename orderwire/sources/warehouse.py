"""Table storage for one installation: the input directory as the initial state, plus all subsequent job writes.

A run updates a dozen tables and must do so atomically. Each write therefore goes to a new Parquet directory,
``<output>/<table>/<commit>-<token>``, and a small JSON manifest in ``<output>/_commits`` then lists the directories
that make up every table. A job that fails before publishing its manifest has no effect and is safe to rerun.

The first update to a table ingests the rows of its input files; files that land later are ingested by the next update.
Small tables are rewritten in full. Large tables are partitioned by day, with a bucketed index from keys to partitions,
and an update replaces only the affected partitions. Reads are always plain scans. Committed data and input files are
never overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cached_property, reduce
from hashlib import sha256
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from orderwire.operators import scans
from orderwire.operators.keyed import aggregate, lookup_null_safe, semi_join
from orderwire.session import apply_defaults
from orderwire.sources.buckets import read_bucketed, write_bucketed
from orderwire.sources.files import HadoopPath
from orderwire.sources.landing import LandingSnapshot
from orderwire.sources.schemas import (
    INPUT_TABLES,
    TABLES,
    get_index_table_name,
    schema_of,
)
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, new_scratch_path


def _new_layout() -> dict:
    return {"folders": [], "periods": {}}


class TableReader:
    """Read access to the tables described by a single manifest."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        manifest: dict,
        cache: dict,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir
        self._manifest = manifest
        # Cache of file listings and scans, shared with derived snapshots and transactions.
        self._known = cache
        self._new_rows: dict[str, list[DataFrame]] = {}

    @property
    def commit(self) -> int:
        """The commit number of this snapshot; 0 for the unmodified input."""
        return self._manifest["commit"]

    @property
    def marks(self) -> dict:
        """Small progress markers, such as a stream's last batch, committed atomically with the tables."""
        return self._manifest["marks"]

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the output directory."""
        return f"{self.output_dir}/{relative_path}"

    def landed(self, table: str) -> LandingSnapshot:
        """Return a snapshot of the input files for ``table``."""
        return self._once(
            ("landed", table),
            lambda: LandingSnapshot(self.spark, self.input_dir, table),
        )

    def new_files(self, table: str) -> list[str]:
        """List the input files that are not yet ingested or, for raw payloads, not yet indexed.

        A table that a job has already written may be absent from the input directory.
        """
        try:
            files = self.landed(table).files
        except FileNotFoundError:
            if not self.is_stored(table):
                raise
            return []
        if (listing := self._manifest["listings"].get(table)) is None:
            return files
        seen = self._once(
            listing,
            lambda: set(
                json.loads(HadoopPath(self.spark, self.path(listing)).read_text())
            ),
        )
        return [file for file in files if file not in seen]

    def is_stored(self, table: str) -> bool:
        """Return whether any job has written to ``table``."""
        return table in self._manifest["tables"]

    def is_large(self, table: str) -> bool:
        """Return whether ``table`` is partitioned, or large enough to be partitioned on its next update."""
        return bool(self._layout(table)["periods"]) or scans.is_large(
            self.read_own(table)
        )

    def version(self, table: str) -> str:
        """Return a hash that changes whenever an input file for ``table`` lands or a job writes to it."""
        return sha256(
            json.dumps([self.landed(table).files, self._folders(table)]).encode()
        ).hexdigest()

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the schema of ``table``. The optimizer eliminates joins and unions with it."""
        return self._once(
            ("empty", table),
            lambda: self.spark.range(1).to(schema_of(table)).filter("false"),
        )

    def read(self, table: str) -> DataFrame:
        """Read the current rows of ``table``; empty if it is not an input and has never been written."""
        included_dfs = [
            df
            for included_table in TABLES[table].includes
            for df in self._parts(included_table)
        ]
        return self._union(
            table,
            [*self._parts(table), *(df.to(schema_of(table)) for df in included_dfs)],
        )

    def read_own(self, table: str) -> DataFrame:
        """Read ``table``, excluding rows that have been moved to the tables it includes."""
        return self._union(table, self._parts(table))

    def near(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read ``table``, pruning partitions with no key in ``keys_df``. The result is a superset of the matching rows.

        ``keys_df`` has the columns of the table's key or of one of its ``found_by`` keys. All-null keys are ignored.
        """
        if not self._layout(table)["periods"]:
            return self.read_own(table)
        return self._union(
            table, self._parts(table, self._periods_with(table, keys_df.dropna("all")))
        )

    def changed_since(
        self, baseline: TableReader, table: str, *columns: str
    ) -> DataFrame:
        """Return the ``columns`` values added or removed since ``baseline``, which must have ingested ``table``."""
        previous = set(baseline._folders(table))
        current = set(self._folders(table))
        added_df = self._union(
            table, [*self._input_parts(table), *self._scans(table, current - previous)]
        )
        removed_df = self._union(table, self._scans(table, previous - current))
        diff_df = added_df.selectExpr(*columns, "1 AS _count").union(
            removed_df.selectExpr(*columns, "-1")
        )
        return (
            aggregate(diff_df, diff_df.columns[:-1], "sum(_count) AS _count")
            .filter("_count != 0")
            .drop("_count")
        )

    def _once(self, key, factory):
        return (
            self._known[key]
            if key in self._known
            else self._known.setdefault(key, factory())
        )

    def _layout(self, table: str) -> dict:
        return self._manifest["tables"].get(table) or _new_layout()

    def _folders(self, table: str, periods: Iterable[str] | None = None) -> list[str]:
        """List the unpartitioned directories and the partition directories for ``periods`` (all by default)."""
        layout = self._layout(table)
        selected_periods = layout["periods"] if periods is None else periods
        return [
            *layout["folders"],
            *(
                folder
                for period in selected_periods
                for folder in layout["periods"][period]
            ),
        ]

    def _parts(
        self, table: str, periods: Iterable[str] | None = None
    ) -> list[DataFrame]:
        stored_dfs = self._scans(table, self._folders(table, periods))
        return [*self._input_parts(table), *stored_dfs, *self._new_rows.get(table, [])]

    def _input_parts(self, table: str) -> list[DataFrame]:
        if table not in INPUT_TABLES:
            return []
        if INPUT_TABLES[table].raw:
            return [self.landed(table).rows()]
        files = self.new_files(table)
        return (
            [
                self._once(
                    ("input", table, *files), lambda: self.landed(table).rows(files)
                )
            ]
            if files
            else []
        )

    def _scans(self, table: str, folders: Iterable[str]) -> list[DataFrame]:
        """Return a list with a single scan of all ``folders``, or an empty list if there are none."""
        table_spec = TABLES[table]
        paths = sorted(map(self.path, folders))

        def build_scan() -> DataFrame:
            if table_spec.bucket_by:
                num_buckets = self._layout(table)["buckets"]
                return read_bucketed(
                    self.spark,
                    paths,
                    table_spec.columns,
                    table_spec.bucket_by,
                    num_buckets,
                )
            reader = self.spark.read.schema(table_spec.columns)
            if table_spec.partition_by:
                # Spark's partition discovery supports only one root path at a time.
                return reduce(DataFrame.union, map(reader.parquet, paths))
            return reader.parquet(*paths, recursiveFileLookup=True)

        return [self._once((table, *paths), build_scan)] if paths else []

    def _union(self, table: str, dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, dfs) if dfs else self.empty(table)

    def _periods_with(self, table: str, keys_df: DataFrame) -> list[str]:
        """Find the partitions that may contain a key in ``keys_df``, using the index or else a key column scan."""
        periods = self._layout(table)["periods"]
        if not periods:
            return []
        if index_exprs := TABLES[table].indexed_as(keys_df.columns):
            hashed_df = keys_df.to(
                self.empty(table).selectExpr(*index_exprs).schema
            ).selectExpr("xxhash64(*) AS key")
            matched_df = semi_join(
                self.read(get_index_table_name(table)), hashed_df, ["key"]
            )
        else:
            (df,) = self._scans(
                table, [folder for folders in periods.values() for folder in folders]
            )
            dated_df = df.selectExpr(
                *keys_df.columns,
                "regexp_extract(_metadata.file_path, '.*/period=(.*)/') AS period",
            )
            matched_df = lookup_null_safe(
                dated_df, keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return sorted(
            set(matched_df.selectExpr("collect_set(period)").first()[0]) & set(periods)
        )


class Warehouse(TableReader):
    """A snapshot of the tables at one commit. Without ``output_dir``, writes go to a new shared scratch directory."""

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        apply_defaults(spark)
        output_path = HadoopPath(
            spark, str(output_dir) if output_dir else new_scratch_path(spark, "output")
        )
        super().__init__(
            spark,
            str(input_dir).rstrip("/"),
            output_path.qualified(),
            self._load(0),
            {},
        )
        if output_dir:
            self.refresh()

    @cached_property
    def settings(self) -> Row:
        """The single row of ``edi_settings``."""
        rows = self.read("edi_settings").take(2)
        if len(rows) != 1:
            raise ValueError("edi_settings must have exactly one row")
        return rows[0]

    def refresh(self) -> None:
        """Advance this snapshot to the latest commit and the current input files."""
        self._known = {}
        self._manifest = self._load(self._latest_commit(self.commit))

    def at(self, commit: int) -> Warehouse:
        """Return a snapshot of the tables as of ``commit``."""
        snapshot = copy.copy(self)
        if commit != self.commit:
            snapshot._manifest = self._load(commit)
        return snapshot

    @contextmanager
    def transaction(self, job_name: str) -> Iterator[Transaction]:
        """Stage writes and, unless the block raises, commit them atomically and advance this snapshot.

        If two jobs write to the same output directory concurrently, the second to commit fails.
        """
        manifest = copy.deepcopy(self._manifest) | {
            "commit": self.commit + 1,
            "job": job_name,
        }
        transaction = Transaction(self, manifest)
        yield transaction
        transaction._write_folders()
        self._manifest_file(manifest["commit"]).publish_text(
            json.dumps(manifest, indent=1)
        )
        self._manifest = manifest

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` in a single commit and return the stored rows."""
        with self.transaction(f"save {table}") as transaction:
            transaction.replace(table, df)
        return self.read(table)

    def _manifest_file(self, commit: int) -> HadoopPath:
        return HadoopPath(self.spark, self.path(f"_commits/{commit:010d}.json"))

    def _latest_commit(self, last_known: int = 0) -> int:
        """Find the latest commit by exponential search, which relies on commit numbers having no gaps."""
        stride = 1
        while stride:
            if self._manifest_file(last_known + stride).exists():
                last_known = last_known + stride
                stride = stride * 2
            else:
                stride //= 2
        return last_known

    def _load(self, commit: int) -> dict:
        if commit == 0:
            return {"commit": 0, "marks": {}, "listings": {}, "tables": {}}
        manifest = json.loads(self._manifest_file(commit).read_text())
        if "listings" not in manifest:
            raise ValueError(
                f"{self.output_dir} was written by an older version; export its tables with that one"
            )
        return manifest


class Transaction(TableReader):
    """A set of writes that are committed atomically. Reads reflect the writes staged so far.

    DataFrames are aligned to the table schema by column name; missing columns are filled with nulls.
    """

    def __init__(self, base_snapshot: Warehouse, manifest: dict):
        super().__init__(
            base_snapshot.spark,
            base_snapshot.input_dir,
            base_snapshot.output_dir,
            manifest,
            base_snapshot._known,
        )
        self._before = base_snapshot
        self._to_partition: set[str] = set()
        self._written: dict[str, str] = {}

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table. The rows stay unpartitioned until the table's next update."""
        self._manifest["tables"].setdefault(table, _new_layout())
        self._new_rows.setdefault(table, []).append(df.to(schema_of(table)))

    def clear(self, table: str) -> None:
        """Truncate the table, but not the tables it includes. Input files that land later still add rows."""
        self._manifest["tables"][table] = _new_layout()
        self._manifest["tables"].pop(get_index_table_name(table), None)
        self._new_rows.pop(table, None)
        with suppress(FileNotFoundError):
            self.mark_files_seen(table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        for name in (table, *TABLES[table].includes):
            self.clear(name)
        self._store_anew(table, df)

    def rewrite(self, table: str) -> None:
        """Compact the table's own rows into well-sized files and rebuild its index, if any."""
        df = self.read_own(table).hint("rebalance")
        self.clear(table)
        self._store_anew(table, df)

    def update(
        self, table: str, keys_df: DataFrame | None, transform: scans.Transform
    ) -> None:
        """Apply ``transform``, which must affect only rows that match ``keys_df`` on its columns.

        The transform receives the partitions that contain a matching row, plus all unpartitioned rows.
        """
        periods = self._periods_with(table, keys_df) if keys_df else []
        existing_df = self._union(table, self._parts(table, periods))
        is_large = self.is_large(table)
        layout = self._manifest["tables"].setdefault(table, _new_layout())
        layout["folders"] = []
        for period in periods:
            del layout["periods"][period]
        self.mark_files_seen(table)
        dfs = (
            self._changed_apart(table, existing_df, keys_df, transform)
            if is_large
            else [transform(existing_df)]
        )
        self._new_rows[table] = [df.to(schema_of(table)) for df in dfs]
        if is_large and TABLES[table].is_dated:
            self._to_partition.add(table)

    def upsert(
        self, table: str, df: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` on the table's key. If ``instead_of`` is given, its keys select the rows to replace."""
        key, df = TABLES[table].key, df.to(schema_of(table))
        keys_df = (df if instead_of is None else instead_of).select(*key)
        self.update(
            table,
            keys_df,
            lambda old_df: lookup_null_safe(
                old_df, keys_df, key, "left_anti"
            ).unionByName(df),
        )

    def mark_files_seen(self, table: str) -> None:
        """Record all of the table's current input files as seen."""
        if table in INPUT_TABLES and self.new_files(table):
            listing = f"{self.new_folder('_listings')}.json"
            HadoopPath(self.spark, self.path(listing)).write_text(
                json.dumps(self.landed(table).files)
            )
            self._manifest["listings"][table], self._known[listing] = listing, set(
                self.landed(table).files
            )

    def written(self, table: str) -> DataFrame:
        """Return the rows this transaction wrote to ``table``. Only valid after the commit."""
        return self._union(
            table,
            self._scans(
                table, [self._written[table]] if table in self._written else []
            ),
        )

    def new_folder(self, name: str) -> str:
        """Generate a unique directory path, relative to the output directory."""
        return f"{name}/{self.commit:010d}-{uuid4().hex[:12]}"

    def _store_anew(self, table: str, df: DataFrame) -> None:
        self.append(table, df)
        if TABLES[table].is_dated and scans.is_large(df):
            self._to_partition.add(table)

    def _changed_apart(
        self,
        table: str,
        df: DataFrame,
        keys_df: DataFrame | None,
        transform: scans.Transform,
    ) -> list[DataFrame]:
        """Apply ``transform`` to ``df`` and return the result as a list of DataFrames.

        If ``keys_df`` has only the ``dated_by`` column, only matching rows are transformed. The other rows keep their
        shuffle partitioning on that column, which the partition date lookup then reuses.
        """
        dated_by = TABLES[table].dated_by
        if not (keys_df and dated_by and keys_df.columns == [dated_by[0]]):
            return [transform(df)]
        flagged_df = lookup_null_safe(
            df, keys_df.distinct().selectExpr("*", "true AS _touched"), keys_df.columns
        )
        return [
            flagged_df.filter("_touched IS NULL").drop("_touched"),
            transform(flagged_df.filter("_touched").drop("_touched")),
        ]

    def _with_period(self, table: str, dfs: list[DataFrame]) -> DataFrame:
        """Union ``dfs`` and add the partition date, from the row itself or the first matching ``dated_by`` table."""
        table_spec, combined_df = TABLES[table], self._union(table, dfs)
        if table_spec.dated_by:
            join_key, sources = table_spec.dated_by
            date_dfs = (
                self._before.near(
                    source_table, combined_df.selectExpr(f"{join_key} AS {source_key}")
                ).selectExpr(
                    f"{source_key} AS {join_key}",
                    f"{priority} AS choice",
                    f"{TABLES[source_table].period} AS time",
                )
                for priority, (source_table, source_key) in enumerate(sources.items())
            )
            lookup_df = aggregate(
                reduce(DataFrame.union, date_dfs).dropna(),
                [join_key],
                "min(struct(choice, time)).time time",
            )
            combined_df = self._union(
                table, [lookup_null_safe(df, lookup_df, [join_key]) for df in dfs]
            )
        period_expr = f"coalesce(string(date({table_spec.period or 'time'})), 'undated') AS period"
        return combined_df.selectExpr(*schema_of(table).names, period_expr)

    def _write_partitions(self, table: str, dfs: list[DataFrame], folder: str) -> bool:
        """Write ``dfs`` partitioned by day and index each partition's new keys. Return False if there are no rows."""
        dated_df = self._with_period(table, dfs).hint("rebalance", "period")
        dated_df.write.parquet(
            self.path(folder), partitionBy="period", compression=HIGH_COMPRESSION_CODEC
        )
        days = [
            name.removeprefix("period=")
            for name in HadoopPath(self.spark, self.path(folder)).folders()
        ]
        if not days:
            return False
        for day in days:
            self._layout(table)["periods"].setdefault(day, []).append(
                f"{folder}/period={day}"
            )

        def build_index_entries(folders: list[str]) -> DataFrame:
            period_expr = (
                "regexp_extract(_metadata.file_path, '.*/period=(.*)/') AS period"
            )
            entry_dfs = [
                df.selectExpr(period_expr, *key).selectExpr(
                    "xxhash64(* EXCEPT (period)) AS key", "period"
                )
                for df in self._scans(table, folders)
                for key in TABLES[table].found_by
            ]
            return self._union(get_index_table_name(table), entry_dfs)

        previous = self._before._layout(table)["periods"]
        replaced = [
            path
            for day in days
            for path in previous.get(day, [])
            if path not in self._folders(table, [day])
        ]
        # Keys in the replaced directories are already indexed, unless the index is being rebuilt.
        indexed_df = build_index_entries(
            replaced if self._layout(get_index_table_name(table))["folders"] else []
        )
        self._write_folder(
            get_index_table_name(table),
            [build_index_entries([folder]).subtract(indexed_df)],
        )
        return True

    def _write_plain(self, table: str, dfs: list[DataFrame], folder: str) -> bool:
        table_spec = TABLES[table]
        layout = self._layout(table)
        path = self.path(folder)
        df = self._union(table, dfs)
        if table_spec.bucket_by:
            num_buckets = layout.setdefault(
                "buckets", self.spark.sparkContext.defaultParallelism
            )
            write_bucketed(df, path, table_spec.bucket_by, num_buckets)
        else:
            df.write.parquet(
                path,
                partitionBy=table_spec.partition_by,
                compression=HIGH_COMPRESSION_CODEC,
            )
        if has_rows := HadoopPath(self.spark, path).has_parquet_rows():
            layout["folders"].append(folder)
        return has_rows

    def _write_folder(self, table: str, dfs: list[DataFrame]) -> None:
        folder = self.new_folder(table)
        write = (
            self._write_partitions if table in self._to_partition else self._write_plain
        )
        if write(table, dfs, folder):
            self._written[table] = folder
        else:
            HadoopPath(self.spark, self.path(folder)).remove()

    def _write_folders(self) -> None:
        for table in self._to_partition:
            self._manifest["tables"].setdefault(
                get_index_table_name(table), _new_layout()
            )
        # The writes are independent and often small, so running them concurrently improves cluster utilization.
        with ThreadPoolExecutor(len(TABLES)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._write_folder),
                    table,
                    dfs,
                )
                for table, dfs in self._new_rows.items()
            ]
        for future in futures:
            future.result()
        self._new_rows = {}
        self._manifest["wrote"] = sorted(self._written)
