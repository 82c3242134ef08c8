"""Compute the outcomes of a processing run and commit its effects.

A run's effects can be committed together or one step at a time. In both cases they derive from the same outcomes,
each is written exactly once, and events are marked processed only in the final commit. Progress is tracked in the
warehouse's marks: ``finished_runs``, plus ``open_run`` while a run is partially committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from orderwire.operators import effects, inbox, matching, outcomes, receipts, reconcile
from orderwire.operators.bodies import MESSAGE_KEY
from orderwire.operators.keyed import last_per_key, lookup
from orderwire.plans.indexes import read_candidate_bodies
from orderwire.plans.queue import WorkQueue
from orderwire.sources.scratch import HIGH_COMPRESSION_CODEC, materialize
from orderwire.sources.warehouse import Transaction, Warehouse
from orderwire.vocabulary import MESSAGE_FORMAT


@dataclass(frozen=True)
class Step:
    """A writer for one ``effect`` of a run. Steps with the same effect are mutually exclusive."""

    effect: str
    name: str
    write: Callable[[Transaction, Run], None]


class Run:
    """The current run over a warehouse's pending events. Each stage is computed lazily and cached.

    Set ``keep_xml`` if ``documents`` will be needed, so that bodies are decoded once for all stages.
    ``visible`` is a SQL predicate that filters the registry rows available to the run.
    """

    event_order = outcomes.BY_EVENT_TIME

    def __init__(
        self,
        warehouse: Warehouse,
        message_format: str = MESSAGE_FORMAT,
        keep_xml: bool = False,
        visible: str = "true",
    ):
        self.warehouse = warehouse
        self.message_format = message_format
        self.keep_xml = keep_xml
        self.visible = visible
        self.id: int = warehouse.marks.get("finished_runs", 0) + 1
        # Inclusive upper bound of the run ids that this run covers.
        self.last_id = self.id
        run_state = warehouse.marks.get("open_run", {})
        self.start = warehouse.at(run_state.get("start", warehouse.commit))
        self._stored_steps: dict[str, str] = dict(run_state.get("steps", {}))
        self._kept_stages: dict[str, str] = dict(run_state.get("stages", {}))
        self._keep_stages_in: str | None = None

    @cached_property
    def queue(self) -> WorkQueue:
        """The work queue as of the start of the run."""
        return WorkQueue(self.start)

    @cached_property
    def events(self) -> DataFrame:
        """The routed events to process."""
        return self._stage(
            "events", lambda: self.queue.route_pending(self.message_format)
        )

    @cached_property
    def registry(self) -> DataFrame:
        """The registry rows that documents are resolved against."""
        return self.start.read("registry").filter(self.visible)

    @cached_property
    def documents(self) -> DataFrame:
        """The events' parsed documents, including the decoded XML."""
        return self._stage("documents", lambda: self.read_messages(keep_xml=True))

    @cached_property
    def messages(self) -> DataFrame:
        """The events' parsed and resolved documents. The XML is dropped to avoid shuffling it in joins."""
        return self._stage("messages", self._resolve_messages)

    @cached_property
    def lines(self) -> DataFrame:
        """The lines of the Changed responses, compared with their order lines."""
        return self._stage("lines", self._compare_lines)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per event with its final outcome."""
        return self._stage("outcomes", self.decide)

    @cached_property
    def staged(self) -> DataFrame:
        """The staged lines of the applied changes."""
        return effects.stage_lines(self.outcomes, self.lines)

    @cached_property
    def line_changes(self) -> DataFrame:
        """The new values of the order lines referenced by the applied changes."""
        return effects.line_changes(self.staged)

    @cached_property
    def sending_notices(self) -> DataFrame:
        """The pending sending notices for outbound messages, matched to the documents that were sent.

        Includes notices and provider ids that arrived after the run started, since they do not affect outcomes.
        """
        notices = materialize(WorkQueue(self.warehouse).sending_notices())
        registry_rows = self.start.near("registry", notices.select("circulation_id"))
        if self.warehouse.commit != self.start.commit:
            registry_rows = registry_rows.union(
                self.warehouse.near("registry", notices.select("circulation_id"))
            )
        matched_notices = matching.match_outbox_events(
            notices, registry_rows.filter(self.visible)
        )
        return materialize(
            matched_notices.selectExpr(
                "*", f"{self.id}L AS run_id", f"{self.event_order} AS seq"
            )
        )

    def receipt_lines(self, staged_lines: DataFrame | None = None) -> DataFrame:
        """Build the run's goods receipt lines from the order lines as of the start of the run."""
        new_receipts = effects.create_receipts(self.outcomes)
        return receipts.receipt_lines(
            new_receipts,
            self.messages,
            self.start.near("order_lines", new_receipts.select("order_id")),
            self.start.read("measure_units"),
            self.start.settings.gtin_type_id,
            staged_lines,
        )

    def read_messages(self, keep_xml: bool) -> DataFrame:
        """Return the events' messages, reusing those cached in the retry queue and parsing the rest from bodies.

        For a body that was previously unreadable, only the files that have landed since are searched.
        """
        if not self.start.is_stored("failed_events"):
            return outcomes.read_messages(
                self.events, read_candidate_bodies(self.start, self.events), keep_xml
            )
        cached = self.queue.failed.filter("message IS NOT NULL").selectExpr(
            "message.*", "document_xml"
        )
        cached = last_per_key(
            cached if keep_xml else cached.drop("document_xml"), MESSAGE_KEY, "readable"
        )
        events = lookup(
            self.events.filter(inbox.HAS_BODY),
            cached.select(*MESSAGE_KEY, "readable"),
            MESSAGE_KEY,
        )
        unparsed = materialize(
            events.filter("readable IS NOT TRUE").select(*MESSAGE_KEY, "readable")
        )
        parsed = outcomes.read_messages(
            unparsed,
            read_candidate_bodies(self.start, unparsed.filter("readable IS NULL")),
            keep_xml,
        )
        return parsed.unionByName(cached.filter("readable"))

    def order_index(self, registry: DataFrame, keys: DataFrame) -> DataFrame:
        """Index orders by number and day from ``registry`` rows that cover ``keys``. Overridden for streaming."""
        return matching.order_index(registry)

    def file_events(self, transaction: Transaction) -> None:
        """Flag and file the open copies. Events that landed while the run was partly stored wait for the next."""
        queue, attempts = self.queue, self.outcomes
        if self._stored_steps:
            queue = WorkQueue(transaction)
            pending_ids = queue.pending().select("event_id")
            attempts = pending_ids.join(attempts, "event_id", "left").fillna(
                {"processed": False}
            )
        queue.file(transaction, attempts, self.documents)

    def sequence(self, classified_events: DataFrame) -> DataFrame:
        """Apply the event ordering rules. Overridden when draining a backlog."""
        return outcomes.sequence_events(classified_events)

    def decide(self) -> DataFrame:
        """Compute every event's outcome."""
        events = self.events.selectExpr(
            "*", f"{self.id}L AS run_id", f"{self.event_order} AS seq"
        )
        classified_events = outcomes.classify_events_independently(
            events, outcomes.classify_messages(self.messages, self.lines)
        )
        return outcomes.finalize_outcomes(events, self.sequence(classified_events))

    def store(self, step: Step) -> None:
        """Commit ``step`` unless it is already committed, leaving the run open.

        The stages it computes are checkpointed in the same commit. Later steps reuse them, which avoids reparsing
        and keeps the steps consistent even if more bodies have landed in the meantime.
        """
        if not self._not_stored([step]):
            return
        with self.warehouse.transaction(step.name) as transaction:
            self._keep_stages_in = transaction.new_folder("_runs")
            step.write(transaction, self)
            self._keep_stages_in = None
            committed_steps = self._stored_steps | {step.effect: step.name}
            transaction.marks["open_run"] = {
                "start": self.start.commit,
                "steps": committed_steps,
                "stages": self._kept_stages,
            }
        self._stored_steps = committed_steps

    def finish(self, transaction: Transaction, steps: Sequence[Step]) -> None:
        """Write the uncommitted ``steps`` and mark the run as finished, both in ``transaction``."""
        for step in self._not_stored(steps):
            step.write(transaction, self)
        transaction.marks.pop("open_run", None)
        transaction.marks["finished_runs"] = self.last_id

    def logged(self, table: str) -> DataFrame:
        """Return the rows that this run has committed to a log table."""
        return self.warehouse.read(table).filter(
            f"run_id BETWEEN {self.id} AND {self.last_id}"
        )

    def require_unstarted(self) -> None:
        """Raise if the run already has committed steps, since they were computed under different rules."""
        if self._stored_steps:
            raise RuntimeError(
                f"Run {self.id} is partly stored; finish it with process_events first"
            )

    def _not_stored(self, steps: Sequence[Step]) -> list[Step]:
        for step in steps:
            if (
                committed_name := self._stored_steps.get(step.effect, step.name)
            ) != step.name:
                raise RuntimeError(
                    f"Run {self.id} has stored '{committed_name}', which rules out '{step.name}'"
                )
        return [step for step in steps if step.effect not in self._stored_steps]

    def _stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        reader = self.warehouse.spark.read
        if name not in self._kept_stages:
            df = compute()
            if self._keep_stages_in is None:
                return materialize(df, codec=HIGH_COMPRESSION_CODEC)
            df.write.parquet(
                self.warehouse.path(f"{self._keep_stages_in}/{name}"),
                compression=HIGH_COMPRESSION_CODEC,
            )
            self._kept_stages[name] = f"{self._keep_stages_in}/{name}"
            reader = reader.schema(df.schema)
        return reader.parquet(self.warehouse.path(self._kept_stages[name]))

    def _resolve_messages(self) -> DataFrame:
        parsed = (
            self.documents.drop("document_xml")
            if self.keep_xml
            else self.read_messages(keep_xml=False)
        )
        parsed = parsed.filter("readable").drop("readable")
        is_large_registry = self.start.is_large("registry")
        if is_large_registry and not self.keep_xml:
            parsed = materialize(parsed)
        order_keys = parsed.selectExpr(*matching.ORIGIN_KEY_EXPRS)
        if is_large_registry:
            order_matches = matching.filter_registry_by_order_number(
                parsed, self._registry_near(order_keys)
            )
            message_candidates = self._registry_near(
                parsed.selectExpr(matching.REPORT_KEY_EXPR)
            )
            message_matches = matching.filter_registry_by_msg_id(
                parsed, message_candidates
            )
        else:
            order_matches = message_matches = self.registry
        orders = self.order_index(order_matches, order_keys)
        return outcomes.resolve_messages(
            parsed, orders, matching.build_sent_message_index(message_matches)
        )

    def _registry_near(self, keys: DataFrame) -> DataFrame:
        return self.start.near("registry", keys).filter(self.visible)

    def _compare_lines(self) -> DataFrame:
        changes = self.messages.filter("order_id IS NOT NULL AND lines IS NOT NULL")
        return reconcile.compare_lines(
            changes.selectExpr("message_id", "order_id", "lines"),
            matching.lines_of(
                changes, self.start.near("order_lines", changes.select("order_id"))
            ),
            self.start.read("products"),
            self.start.read("measure_units"),
            self.start.settings.gtin_type_id,
            *reconcile.LINE_VALUE_COLUMNS,
            "comment",
        )
