"""Streaming event processing: each micro-batch is a run over new events and failed events that may now succeed.

A failed event is stored with the keys of its missing dependencies. Each micro-batch derives the same keys from the
bodies, registry rows, order lines and master data received since the previous one, and retries only matching events.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame

from orderwire.operators import cures, effects, matching, outcomes
from orderwire.operators.keyed import aggregate, lookup, semi_join
from orderwire.plans import steps
from orderwire.plans.indexes import read_unindexed_payloads
from orderwire.plans.queue import EVENT_KEY, WorkQueue
from orderwire.plans.run import Run
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from orderwire.sources.warehouse import Transaction
from orderwire.streaming.runner import Stream

_MASTER_DATA = ("products", "measure_units")
# New rows in these tables, from an input file or another job, may allow a failed event to succeed.
RETRY_TRIGGER_TABLES = ("bodies", "registry", "order_lines", *_MASTER_DATA)


class MicroBatchRun(Run):
    """A run, in arrival order, over new events matching the ``arrived`` filter and failed events due for a retry.

    With ``hold_changed``, a changed order keeps its order key (number and date) until it is resent. Otherwise the key
    can match any other order that shares it, as between batch runs. The run's outcomes include an event only if its
    outcome is new or has changed.
    """

    event_order = outcomes.BY_ARRIVAL

    def __init__(
        self,
        stream: Stream,
        transaction: Transaction,
        message_format: str,
        hold_changed: bool,
        arrived: str | None,
    ):
        super().__init__(stream.warehouse, message_format, keep_xml=True)
        self.require_unstarted()
        self._job = stream.name
        self._transaction = transaction
        self._hold_changed = hold_changed
        self._arrived = arrived
        self._master_data = [self.start.version(table) for table in _MASTER_DATA]

    def apply(self) -> None:
        """Stage all of the run's writes in the micro-batch's transaction."""
        transaction = self._transaction
        changed_df = effects.get_changed_documents(self.outcomes)
        self.finish(transaction, [*steps.COMMON_STEPS, *steps.IN_PLACE_STEPS])
        orders_df = semi_join(
            self.start.near("registry", changed_df).filter(matching.IS_ORDER_ROW),
            changed_df,
            ["doc_id"],
        )
        detached_df = orders_df.selectExpr(
            *matching.REGISTRY_ORDER_KEY_EXPRS, "doc_id"
        ).dropna()
        if self._hold_changed:
            transaction.update(
                "detached_orders",
                detached_df.select(*matching.ORDER_KEY),
                lambda df: aggregate(
                    df.union(detached_df), matching.ORDER_KEY, "max(doc_id) AS doc_id"
                ),
            )
        else:
            transaction.replace("detached_orders", detached_df)
        transaction.marks["last_batch_run"] = {
            "run": [self._job, self.id],
            "commit": transaction.commit,
            "master_data": self._master_data,
        }

    @cached_property
    def queue(self) -> WorkQueue:
        last_run = self.start.marks.get("last_batch_run", {})
        # Changes since another job's run are not tracked, so in that case retry every failed event once.
        if last_run.get("run") != [self._job, self.id - 1]:
            return WorkQueue(self._transaction, self._arrived)
        retry_keys_df = materialize(
            self._cures_since(last_run).toDF("cure").dropna().distinct()
        )
        missing_deps_df = self.start.near("failed_events", retry_keys_df).selectExpr(
            "event_id", "explode(lacks) AS cure"
        )
        untried_ids_df = WorkQueue(self._transaction, self._arrived).untried.select(
            *EVENT_KEY
        )
        retry_ids_df = (
            semi_join(missing_deps_df, retry_keys_df, ["cure"])
            .select(*EVENT_KEY)
            .union(untried_ids_df)
        )
        retry_df = materialize(
            semi_join(
                self.start.near("failed_events", retry_ids_df), retry_ids_df, EVENT_KEY
            )
        )
        return WorkQueue(self._transaction, self._arrived, retry_df)

    @cached_property
    def outcomes(self) -> DataFrame:
        previous_df = self.queue.failed.selectExpr(
            "event_id", "last_outcome AS outcome"
        ).distinct()
        changed_df = lookup(
            self._attempts, previous_df, previous_df.columns, "left_anti"
        )
        return (
            materialize(changed_df, codec=HIGH_COMPRESSION_CODEC)
            if self.start.is_stored("failed_events")
            else self._attempts
        )

    def order_index(self, registry_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if not self._hold_changed:
            return super().order_index(registry_df, keys_df)
        return matching.build_order_index_with_detached(
            registry_df, self.start.near("detached_orders", keys_df)
        )

    def file_events(self, transaction: Transaction) -> None:
        self.queue.file(transaction, self._attempts, self.documents)

    @cached_property
    def _attempts(self) -> DataFrame:
        return materialize(self.decide(), codec=HIGH_COMPRESSION_CODEC)

    def _cures_since(self, last_run: dict) -> DataFrame:
        current = self.start
        previous = self.start.at(last_run["commit"])
        registry_diff_df = current.changed_since(
            previous,
            "registry",
            *matching.REGISTRY_ORDER_KEY_EXPRS,
            "doc_id",
            "doc_type",
        )
        match_cols = (
            "line_id",
            "line_no",
            "identifier_code",
            "identifier_type_id",
            "product_id",
            "unit_id",
        )
        retry_key_dfs = [
            read_unindexed_payloads(current, "bodies").selectExpr(cures.BODY),
            registry_diff_df.selectExpr(cures.ORDER_DEPENDENCY),
            current.changed_since(
                previous, "order_lines", "order_id", *match_cols
            ).selectExpr(cures.LINES_DEPENDENCY),
        ]
        if not self._hold_changed:
            retry_key_dfs.append(
                current.read("detached_orders").selectExpr(cures.ORDER_DEPENDENCY)
            )
        if self._master_data != last_run["master_data"]:
            retry_key_dfs.append(
                current.spark.sql(f"SELECT {cures.MASTER_DATA_DEPENDENCY}")
            )
        return reduce(DataFrame.union, retry_key_dfs)


def process_inbox_stream(
    stream: Stream, message_format: str, hold_changed: bool
) -> None:
    """Run ``stream`` over new inbox files and changes to the tables that can trigger a retry.

    A micro-batch's files give the feed's high-water mark; the stored inbox gives the pending events up to that mark.
    """
    commits_df = stream.commits_to("inbox").selectExpr("true AS was_loaded")
    arrivals_df = (
        stream.landing("inbox")
        .select("page_seq")
        .unionByName(commits_df, allowMissingColumns=True)
    )

    def summarize_progress(batch_df: DataFrame) -> DataFrame:
        summary_df = batch_df.selectExpr(
            "max(page_seq) AS page_seq",
            "bool_or(was_loaded) AS was_loaded",
            "count(*) AS rows",
        )
        return summary_df.filter("rows > 0")

    def process_batch(transaction: Transaction, progress_df: DataFrame) -> None:
        arrival_filter = None
        progress = stream.files_per_batch and progress_df.first()
        if progress and progress.page_seq is not None and not progress.was_loaded:
            arrival_filter = f"page_seq <= {progress.page_seq}L"
        MicroBatchRun(
            stream, transaction, message_format, hold_changed, arrival_filter
        ).apply()

    stream.run(
        stream.woken_by(arrivals_df, *RETRY_TRIGGER_TABLES),
        process_batch,
        reduce=summarize_progress,
        files_of=("inbox", "bodies", "registry"),
    )
