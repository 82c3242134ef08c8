"""End-to-end processing runs: route, parse, match to an order and apply every pending event."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators import effects, outcomes, reconcile
from orderwire.operators.keyed import aggregate, last_per_key
from orderwire.plans import steps
from orderwire.plans.ingest import ingest
from orderwire.plans.run import Run, Step
from orderwire.sources.scratch import materialize, scratch_scope
from orderwire.sources.warehouse import Transaction, Warehouse
from orderwire.vocabulary import MESSAGE_FORMAT


def process(
    run: Run, job: str, extra_steps: list[Step] = steps.IN_PLACE_STEPS
) -> DataFrame:
    """Commit ``run`` in a single transaction and return its logged outcomes."""
    with scratch_scope(), run.warehouse.transaction(job) as transaction:
        run.finish(transaction, [*steps.COMMON_STEPS, *extra_steps])
    return run.logged("outcomes")


def process_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    revise_as_of: datetime | None = None,
    accept_changes: bool | None = None,
    audit: bool = False,
    link_notices: bool = False,
) -> DataFrame:
    """Process the pending inbox events once and return each event's outcome.

    Orders, lines, registry, logs and inbox flags are committed atomically. A failed event does not modify business
    tables or block other events, and stays pending for the next run.

    With ``revise_as_of``, a changed order is superseded by a new version instead of updated in place.
    ``accept_changes``, if set, acknowledges changes as accepted or rejected. ``audit`` logs the XML of every
    response matched to an order, and ``link_notices`` records each sending notice in the status history.
    """
    extra_steps = (
        [steps.add_successor_lines, steps.retire_orders(revise_as_of)]
        if revise_as_of
        else [*steps.IN_PLACE_STEPS]
    )
    if accept_changes is not None:
        extra_steps.append(steps.acknowledge_changes(accept_changes))
    if audit:
        extra_steps.append(steps.add_audit_log)
    if link_notices:
        extra_steps.append(steps.link_sending_notices)
    run = Run(Warehouse(spark, input_dir, output_dir), message_format, keep_xml=True)
    return process(run, "process_events", extra_steps).selectExpr(
        "event_id", "outcome", "doc_id", "processed"
    )


def mark_processed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Finish the current run and return each inbox row's processed flag and whether it has a document.

    Processed events are never reprocessed, so any uncommitted effects of the run are committed with the flags.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    process(Run(warehouse, message_format, keep_xml=True), "mark_processed")
    return (
        warehouse.read("inbox")
        .selectExpr(
            "page_seq",
            "pos",
            "event_id",
            "is_processed",
            "document_xml IS NOT NULL AS has_document",
        )
        .distinct()
    )


def ingest_and_process(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Run the scheduled job: ingest new pages, process all pending events, and return a status summary per order.

    Each stage commits separately, so rerunning after a failure between them produces the same tables.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    ingest(warehouse)
    logged_outcomes = process(
        Run(warehouse, message_format, keep_xml=True), "ingest_and_process"
    )
    order_totals = aggregate(
        warehouse.read("order_lines"),
        ["order_id"],
        "sum(volume) AS total_volume",
        "sum(net_sum) AS total_net_sum",
    )
    return (
        warehouse.read("purchase_orders")
        .join(effects.summarize_order_activity(logged_outcomes), "order_id", "left")
        .join(order_totals, "order_id", "left")
        .selectExpr(
            "order_id",
            "status_code",
            "outcome AS last_outcome",
            "coalesce(applied_events, 0) AS applied_events",
            "coalesce(receipts, 0) AS receipts",
            "total_volume",
            "total_net_sum",
        )
    )


def retry_pending_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    registered_before: date = date(2024, 2, 15),
) -> DataFrame:
    """Process against registry rows dated before ``registered_before``, then retry failures against all rows.

    Returns both outcomes of each event, which identifies documents that arrived before their order was registered.
    The retry is a normal run from the committed state, so every later ``process_events`` retries in the same way.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    registry_filter = f"doc_date < TIMESTAMP_NTZ '{registered_before.isoformat()}'"
    first_run = Run(warehouse, message_format, keep_xml=True, visible=registry_filter)
    first_run.require_unstarted()
    first_outcomes = process(first_run, "retry_pending_events")
    retry_outcomes = process(
        Run(warehouse, message_format, keep_xml=True), "retry_pending_events"
    )
    return aggregate(
        first_outcomes.union(retry_outcomes),
        ["event_id"],
        "min_by(outcome, run_id) AS first_outcome",
        f"max(outcome) FILTER (WHERE run_id > {first_run.id}) AS second_outcome",
        "max_by(doc_id, run_id) AS doc_id",
        "max_by(processed, run_id) AS processed",
        "CAST(count(*) AS INT) AS attempts",
    )


class _BacklogRun(Run):
    """All consecutive runs of a backlog computed at once, with changed orders re-exported between runs."""

    def __init__(self, warehouse: Warehouse, message_format: str):
        super().__init__(warehouse, message_format, keep_xml=True)
        self.require_unstarted()
        self.last_id = self.outcomes.selectExpr("max(run_id)").first()[0] or self.id

    def sequence(self, classified_events: DataFrame) -> DataFrame:
        return outcomes.sequence_with_reexports(classified_events)

    @cached_property
    def staged(self) -> DataFrame:
        return materialize(
            reconcile.carry_changes_forward(
                effects.stage_lines(self.outcomes, self.lines)
            )
        )


class _PendingRuns(Run):
    """The uncommitted runs of a backlog up to ``last_id``, excluding outcomes already in ``logged_outcomes``."""

    def __init__(self, backlog: _BacklogRun, last_id: int, logged_outcomes: DataFrame):
        super().__init__(backlog.warehouse, backlog.message_format)
        self.last_id = min(last_id, backlog.last_id)
        run_filter = f"run_id BETWEEN {self.id} AND {self.last_id}"
        self.outcomes = backlog.outcomes.filter(run_filter).join(
            logged_outcomes, ["event_id", "outcome"], "left_anti"
        )
        self.staged = backlog.staged.filter(run_filter)
        self.documents = backlog.documents
        self.messages = backlog.messages
        self.lines = backlog.lines
        self._pending = backlog.outcomes.filter(f"run_id >= {self.id} OR NOT processed")

    def file_events(self, transaction: Transaction) -> None:
        attempts = self._pending.selectExpr(
            "* EXCEPT (outcome, processed)",
            f"IF(run_id <= {self.last_id}, outcome, NULL) AS outcome",
            f"processed AND run_id <= {self.last_id} AS processed",
        )
        self.queue.file(transaction, attempts, self.documents)

    def receipt_lines(self, staged_lines: DataFrame | None = None) -> DataFrame:
        return super().receipt_lines(
            self.staged if self.last_id > self.id else staged_lines
        )


def drain_backlog_with_reexport(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    runs_per_commit: int | None = None,
) -> DataFrame:
    """Drain the backlog by alternating runs and re-exports until no more events can succeed.

    A run applies one change per order, and later responses are blocked until the order is re-exported.
    Returns the run that processed each event and its latest outcome. Each change applies on top of the line values
    produced by the previous one.

    The runs are computed together, not iteratively, so the number of passes does not depend on the number of
    changes per order. By default the first run, which resolves most events, is committed alone and the rest
    together; ``runs_per_commit`` sets a fixed batch size instead. An interrupted drain resumes from its last
    committed run. Deferred events are not treated as errors, and events that cannot succeed are logged once.
    """
    if runs_per_commit is not None and runs_per_commit < 1:
        raise ValueError("runs_per_commit must be at least 1")
    warehouse = Warehouse(spark, input_dir, output_dir)
    base_run_id = warehouse.marks.get(
        "draining_after_run", warehouse.marks.get("finished_runs", 0)
    )
    with scratch_scope():
        backlog = _BacklogRun(warehouse, message_format)
        logged_failures = warehouse.read("outcomes").filter(
            f"run_id > {base_run_id} AND NOT processed"
        )
        committed_run_id = backlog.id - 1
        while committed_run_id < backlog.last_id:
            default_batch_size = (
                1 if committed_run_id == base_run_id else backlog.last_id
            )
            batch = _PendingRuns(
                backlog,
                committed_run_id + (runs_per_commit or default_batch_size),
                logged_failures,
            )
            with warehouse.transaction("drain_backlog_with_reexport") as transaction:
                batch.finish(
                    transaction,
                    [
                        *steps.COMMON_STEPS,
                        steps.edit_lines,
                        steps.detach_and_reattach_orders,
                    ],
                )
                transaction.marks.pop("draining_after_run", None)
                if batch.last_id < backlog.last_id:
                    transaction.marks["draining_after_run"] = base_run_id
            committed_run_id = batch.last_id

    attempts = warehouse.read("outcomes").filter(f"run_id > {base_run_id}")
    attempts = attempts.selectExpr(
        "event_id", "run_id", "outcome", "doc_id", "processed"
    )
    return last_per_key(attempts, ["event_id"], "run_id").selectExpr(
        "event_id",
        f"CAST(IF(processed, run_id - {base_run_id}, NULL) AS INT) AS processed_in_run",
        "outcome",
        "doc_id",
    )
