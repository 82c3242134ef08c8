"""Shared streaming logic: one commit per micro-batch, and event deduplication.

No stream uses a watermark, because events must be processed and duplicates dropped no matter how late they
arrive. Results are therefore stored in warehouse tables, where late events can still update them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderwire.functions.codes import is_one_of, quote
from orderwire.operators.inbox import FEED_ORDER
from orderwire.operators.keyed import aggregate, first_per_key, lookup_null_safe
from orderwire.operators.scans import Transform, repartition_if_needed
from orderwire.sources.schemas import TABLES
from orderwire.sources.scratch import materialize, scratch_scope
from orderwire.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, DataFrame], object]


@dataclass(frozen=True)
class Stream:
    """A named stream from a warehouse's input directory into its tables.

    Without a trigger ``interval``, such as "1 minute", it processes the available files and returns.
    When restarted with the same output directory, it resumes after the last committed batch.
    """

    name: str
    warehouse: Warehouse
    files_per_batch: int | None = None
    interval: str | None = None

    def landing(self, table: str) -> DataFrame:
        """Return an input table as a streaming DataFrame, including each row's source location."""
        return self.warehouse.landed(table).stream(self.files_per_batch)

    def read(self, table: str) -> DataFrame:
        """Return the ``landing`` stream, repartitioned for parsing if needed."""
        return repartition_if_needed(
            self.landing(table), like=self.warehouse.landed(table).rows()
        )

    def commits_to(self, *tables: str) -> DataFrame:
        """Return a stream with one row (commit) for each commit by another job to any of ``tables``."""
        manifests = self.warehouse.spark.readStream.json(
            self.warehouse.path("_commits/*.json"),
            "commit BIGINT, job STRING, wrote ARRAY<STRING>",
            multiLine=True,
        )
        other_job_commits = manifests.filter(f"job != {quote(self.name)}")
        return other_job_commits.filter(
            f"exists(wrote, name -> {is_one_of('name', tables)})"
        ).select("commit")

    def woken_by(self, df: DataFrame, *tables: str) -> DataFrame:
        """Add all-null rows to ``df`` to trigger a batch when ``tables`` get a new file or a commit from another job.

        No columns are read from those files.
        """
        for signals in [
            self.commits_to(*tables),
            *(self.warehouse.landed(table).stream() for table in tables),
        ]:
            df = df.unionByName(signals.select(), allowMissingColumns=True)
        return df

    @property
    def last_batch(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self.warehouse.marks.get(self.name, -1)

    def run(
        self,
        df: DataFrame,
        handler: BatchHandler,
        reduce: Transform | None = None,
        files_of: Sequence[str] = (),
    ) -> None:
        """Apply ``reduce`` to each micro-batch of ``df`` and pass it to ``handler`` in its own transaction.

        The batch id is committed with the batch's writes, so a batch that Spark replays after a restart is skipped.
        If another job, such as an export, commits first, the batch is retried on top of that commit.
        Empty batches are skipped unless one of the tables in ``files_of`` has a new file.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with self.warehouse.transaction(self.name) as transaction:
                handler(transaction, batch)
                transaction.marks[self.name] = batch_id

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Compute replayed batches too, or the state store would miss them. Read the result back
                # through the warehouse session, as the stream's cloned session has adaptive execution disabled.
                batch = materialize(
                    reduce(batch) if reduce else batch, self.warehouse.spark
                )
                self.warehouse.refresh()
                if not any(map(self.warehouse.new_files, files_of)) and batch.isEmpty():
                    return
                while self.last_batch < batch_id:
                    try:
                        commit_batch(batch, batch_id)
                    except FileExistsError:
                        self.warehouse.refresh()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", self.warehouse.path(f"_streams/{self.name}"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_on_new_events(
        self, raw_events: DataFrame, handler: BatchHandler, woken_by: Sequence[str] = ()
    ) -> None:
        """Like ``run``, but deduplicate events so that ``handler`` receives only the first occurrence of each."""
        events_with_counts = with_occurrence_counts(raw_events)
        self.run(
            (
                self.woken_by(events_with_counts, *woken_by)
                if woken_by
                else events_with_counts
            ),
            handler,
            reduce=new_events,
        )


def with_occurrence_counts(raw_events: DataFrame) -> DataFrame:
    """Add one row per event id in each micro-batch, with its running occurrence count in ``copies_so_far``.

    ``dropDuplicates`` would keep an arbitrary occurrence in a batch rather than the first, and would send all of an
    event's duplicates to one task. A count is partially aggregated before the shuffle and stores one number per event.
    """
    counts = aggregate(raw_events, ["event_id"], "count(*) AS copies_so_far")
    return raw_events.unionByName(counts, allowMissingColumns=True)


def new_events(batch: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the first occurrence of each previously unseen event in a ``with_occurrence_counts`` batch.

    Non-event rows are also kept, one per distinct value of the ``also_by`` columns.
    """
    seen_before_expr = "max(copies_so_far) > count(page_seq) AS seen_before"
    return (
        first_per_key(
            batch,
            ["event_id", *also_by],
            f"page_seq IS NULL, {FEED_ORDER}",
            seen_before_expr,
        )
        .filter("seen_before IS NOT TRUE")
        .drop("seen_before", "copies_so_far")
    )


def merge_aggregates(
    transaction: Transaction, table: str, df: DataFrame, **agg_funcs: str
) -> DataFrame:
    """Aggregate ``df`` by key together with the matching rows of ``table``, using "sum", "min" or "max" per column."""
    key_columns = TABLES[table].key
    agg_exprs = [f"{func}({column}) AS {column}" for column, func in agg_funcs.items()]
    incoming = aggregate(df, key_columns, *agg_exprs)
    existing = transaction.near(table, incoming.select(*key_columns)).selectExpr(
        *key_columns, *agg_funcs
    )
    return materialize(
        aggregate(
            incoming.union(
                lookup_null_safe(existing, incoming, key_columns, "left_semi")
            ),
            key_columns,
            *agg_exprs,
        )
    )
