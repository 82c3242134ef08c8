"""The inbox as a work queue: the single source of truth for which events are pending.

An event row moves through three tables, which ``Warehouse.read("inbox")`` exposes as one:

- ``inbox`` itself holds the rows that landed or were loaded since the last run.
- ``failed_events`` is the retry queue: rows of pending events, with their parsed message and missing dependencies.
- ``finished_events`` holds the remaining rows until they move to ``inbox_archive``.

``finished_ids`` lists the finished and archived events, bucketed by id. New rows are checked against it once, so a
duplicate is never reprocessed, regardless of when or where it lands, and the check does not scan the finished rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from orderwire.operators import effects, inbox, scans
from orderwire.operators.keyed import lookup, lookup_null_safe, semi_join
from orderwire.operators.scans import Transform, repartition_if_needed
from orderwire.sources.schemas import INPUT_TABLES, schema_of
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from orderwire.sources.warehouse import TableReader, Transaction

EVENT_KEY = ["event_id"]


class WorkQueue:
    """The open rows in ``tables``, optionally limited to new rows matching ``arrived`` and failed ``retry_rows``."""

    def __init__(
        self,
        tables: TableReader,
        arrived: str | None = None,
        retry_rows: DataFrame | None = None,
    ):
        self._tables = tables
        self._arrived = arrived
        self._woken = retry_rows
        self.untried = (
            tables.read_own("inbox").filter(arrived)
            if arrived
            else tables.read_own("inbox")
        )
        self.failed = tables.read("failed_events") if retry_rows is None else retry_rows
        self._has_landed_files = bool(tables.new_files("inbox"))

    def route_pending(self, message_format: str) -> DataFrame:
        """Return the pending events with the columns produced by ``route_inbox_rows``."""
        return self.pending(
            lambda df: inbox.route_inbox_rows(
                self.described(df, inbox.IS_INCOMING), message_format
            )
        )

    def sending_notices(self) -> DataFrame:
        """Return the pending sending notices for outbound messages, with the provider's message and circulation ids."""
        return self.pending(
            lambda df: inbox.to_notices(self.described(df, inbox.IS_OUTGOING))
        ).filter("is_sending")

    def pending(self, transform: Transform = inbox.positions) -> DataFrame:
        """Return each pending event's first row with ``transform`` applied. Only unprocessed rows are read in full."""
        unprocessed_rows = self.open_copies.filter("is_processed = false")
        other_rows = inbox.positions(
            self.open_copies.filter("is_processed IS NOT FALSE")
        )
        if self._tables.is_stored("finished_ids"):
            other_rows = other_rows.unionByName(
                self._finished_before, allowMissingColumns=True
            )
        return inbox.get_pending_events(
            transform(repartition_if_needed(unprocessed_rows)), other_rows
        )

    def known(self, events: DataFrame | None = None) -> DataFrame:
        """Return the event ids in the inbox or its archive, optionally limited to ``events``. Ids may repeat."""
        tables = self._tables
        failed_rows = (
            self.failed
            if events is None
            else tables.near("failed_events", events.select(*EVENT_KEY))
        )
        id_dfs = [
            self.untried.select(*EVENT_KEY).union(failed_rows.select(*EVENT_KEY)),
            tables.read("finished_ids"),
        ]
        return DataFrame.union(
            *(
                id_dfs
                if events is None
                else (semi_join(ids, events, EVENT_KEY) for ids in id_dfs)
            )
        )

    def events(self, *columns: str, meta_of: str | None = None) -> DataFrame:
        """Return all events deduplicated, including finished and archived. Rows matching ``meta_of`` get ``meta``."""
        inbox_columns = schema_of("inbox").names
        inbox_rows = repartition_if_needed(self.untried)
        inbox_rows = self.described(inbox_rows, meta_of) if meta_of else inbox_rows
        for table in filter(
            self._tables.is_stored, (*INPUT_TABLES["inbox"].includes, "inbox_archive")
        ):
            stored_rows = self._tables.read(table).selectExpr(*inbox_columns)
            inbox_rows = inbox_rows.unionByName(
                inbox.with_stored_metadata(stored_rows, meta_of)
                if meta_of
                else stored_rows
            )
        return inbox.deduplicate_events(inbox_rows, *columns)

    def described(self, open_rows: DataFrame, condition: str = "true") -> DataFrame:
        """Populate ``meta`` on the ``open_rows`` matching ``condition``. JSON is parsed only if a row lacks it."""
        return (
            inbox.with_metadata if self._lacks_metadata else inbox.with_stored_metadata
        )(open_rows, condition)

    def file(
        self, transaction: Transaction, attempts: DataFrame, documents: DataFrame
    ) -> None:
        """Move the open rows to the retry queue or ``finished_events``. ``attempts`` must cover all pending events."""
        marked_rows = effects.mark_processed(
            repartition_if_needed(self.open_copies), attempts, documents
        )
        if scans.is_large(marked_rows):
            # These rows feed two table writes; materialize them to avoid shuffling all events and documents twice.
            marked_rows = materialize(marked_rows, codec=HIGH_COMPRESSION_CODEC)
        failed_rows, finished_rows = (
            self.described(marked_rows.filter(condition))
            for condition in ("waits", "NOT waits")
        )
        finished_ids = lookup(
            self.open_copies, attempts.filter("NOT processed"), EVENT_KEY, "left_anti"
        ).select(*EVENT_KEY)
        if self._tables.is_stored("finished_ids"):
            finished_ids = lookup(
                finished_ids, self._finished_before, EVENT_KEY, "left_anti"
            )

        if self._arrived:
            transaction.upsert(
                "inbox", transaction.empty("inbox"), instead_of=self.untried
            )
        else:
            transaction.clear("inbox")
        if self._woken is None:
            transaction.replace("failed_events", failed_rows)
        else:
            transaction.upsert("failed_events", failed_rows, instead_of=self._woken)
        transaction.append("finished_events", finished_rows)
        transaction.append("finished_ids", finished_ids)

    @cached_property
    def open_copies(self) -> DataFrame:
        """The union of unattempted and failed rows, with the retry queue's schema."""
        return self.untried.unionByName(self.failed, allowMissingColumns=True)

    @cached_property
    def _finished_before(self) -> DataFrame:
        """The ids of finished events that have a duplicate among the unattempted rows."""
        return materialize(
            semi_join(self._tables.read("finished_ids"), self.untried, EVENT_KEY)
        )

    @cached_property
    def _lacks_metadata(self) -> bool:
        return (
            self._has_landed_files or not self.untried.filter("meta IS NULL").isEmpty()
        )


def upsert_inbox_rows(transaction: Transaction, updates: DataFrame) -> None:
    """Upsert inbox rows by key. Affected events are re-evaluated, so clearing the processed flag reopens an event."""
    event_ids = materialize(updates.select(*EVENT_KEY).distinct())
    key_columns = INPUT_TABLES["inbox"].key
    unchanged_rows = lookup_null_safe(
        semi_join(transaction.read("inbox"), event_ids, EVENT_KEY),
        updates,
        key_columns,
        "left_anti",
    )
    for table in ("inbox", *INPUT_TABLES["inbox"].includes, "finished_ids"):
        transaction.update(
            table, event_ids, lambda df: lookup(df, event_ids, EVENT_KEY, "left_anti")
        )
    transaction.append("inbox", unchanged_rows.unionByName(updates))
