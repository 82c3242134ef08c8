"""Streaming jobs for event ingestion and processing."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators import effects, inbox
from orderwire.operators.bodies import BODY_KEY, decode_bodies
from orderwire.operators.keyed import last_per_key, lookup, semi_join
from orderwire.sources.schemas import RUN_COLUMNS
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Transaction, Warehouse
from orderwire.streaming.applying import (
    RETRY_TRIGGER_TABLES,
    MicroBatchRun,
    process_inbox_stream,
)
from orderwire.streaming.loading import read_entry_stream, load_batch
from orderwire.streaming.runner import Stream, new_events, with_occurrence_counts
from orderwire.vocabulary import MESSAGE_FORMAT


def stream_ingest_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest pages into the inbox as they land, deduplicating events, and return the inbox.

    In a new output directory the inbox starts empty. After ``ingest_events`` the stream continues with the unread
    pages, and the two jobs can alternate. Offsets are kept current and invalid pages are quarantined, but the stream
    itself resumes from its checkpoint. A mailbox that is registered later is backfilled from earlier pages.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    stream = Stream("stream_ingest_events", warehouse, files_per_batch, interval)
    stream.run(
        stream.woken_by(read_entry_stream(stream), "boxes"),
        lambda transaction, batch_df: transaction.append(
            "inbox", load_batch(stream, transaction, batch_df)
        ),
    )
    inbox_df = (
        warehouse.read("inbox")
        if warehouse.is_stored("inbox")
        else warehouse.empty("inbox")
    )
    return inbox_df.drop("is_processed", *RUN_COLUMNS)


def _get_order_statuses(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("purchase_orders")
        .join(
            effects.summarize_order_activity(warehouse.read("outcomes")),
            "order_id",
            "left",
        )
        .selectExpr(
            "order_id",
            "status_code",
            "event_id AS last_event_id",
            "coalesce(applied_events, 0) AS applied_events",
            "coalesce(changed, false) AS changed",
        )
    )


def stream_process_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply inbox events to orders as they arrive and return the status of each order.

    The stream tracks new inbox files in the input directory and commits by other jobs, such as ingestion. These give
    the feed's high-water mark; the stored inbox gives the pending events up to that mark. Each micro-batch is a run
    that applies its events in arrival order, flags them and attaches their documents in a single commit.

    An event with a missing body, order or usable line is retried when that dependency lands as a file or is written
    by another job. It is logged again only if its outcome changes. Other failures stay pending for a batch run.
    Responses to a changed order are deferred until the order has been resent.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    stream = Stream("stream_process_events", warehouse, files_per_batch, interval)
    process_inbox_stream(stream, message_format, hold_changed=True)
    return _get_order_statuses(warehouse)


def stream_retry_on_arrival(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Retry pending events as soon as their body or their order's registry row lands, even if no new event arrives.

    Returns each event with the run that processed it and its outcome and doc_id from that run. These are null while the
    event is pending, which has no timeout. Each micro-batch is equivalent to a batch run in arrival order. So, unlike
    in ``stream_process_events``, a changed order's key (number and date) can match another order that shares it from
    the next micro-batch onward.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    stream = Stream("stream_retry_on_arrival", warehouse, files_per_batch, interval)
    process_inbox_stream(stream, message_format, hold_changed=False)
    success_expr = "IF(processed, struct(run_id AS processed_in_run, outcome, doc_id), NULL) AS success"
    attempts_df = warehouse.read("outcomes").selectExpr(
        "event_id", "run_id", success_expr
    )
    return last_per_key(attempts_df, ["event_id"], "run_id").selectExpr(
        "event_id", "success.*"
    )


def stream_ingest_and_process(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Continuously ingest pages and apply their events to orders, and return the status of each order.

    Equivalent to ``stream_ingest_events`` feeding ``stream_process_events``, with one shared commit per micro-batch.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    stream = Stream("stream_ingest_and_process", warehouse, files_per_batch, interval)

    def load_and_apply(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(
            "inbox", materialize(load_batch(stream, transaction, batch_df))
        )
        MicroBatchRun(
            stream, transaction, message_format, hold_changed=True, arrived=None
        ).apply()

    stream.run(
        stream.woken_by(read_entry_stream(stream), "boxes", *RETRY_TRIGGER_TABLES),
        load_and_apply,
    )
    return _get_order_statuses(warehouse)


def _read_prior_batch_documents(
    warehouse: Warehouse, events_df: DataFrame
) -> DataFrame:
    """Read the documents from earlier micro-batches that ``events_df`` references, deduplicated by body key."""
    documents_df = warehouse.near("landed_documents", events_df.select(*BODY_KEY))
    return semi_join(documents_df, events_df, BODY_KEY).dropDuplicates(BODY_KEY)


def stream_attach_bodies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join message events to their bodies, whichever arrives first, and return the matched pairs.

    There is no time bound, so a stream-stream join would keep every body in executor state indefinitely.
    Instead, each body is decoded once into ``landed_documents``, and unmatched events are kept in ``waiting_events``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    stream = Stream("stream_attach_bodies", warehouse, files_per_batch, interval)
    metadata_df = inbox.extract_message_meta(
        inbox.with_metadata(stream.read("inbox"), inbox.IS_INCOMING)
    )
    routed_df = inbox.route_events(metadata_df, message_format)
    counted_df = with_occurrence_counts(
        routed_df.selectExpr(*inbox.COPY_KEY, *BODY_KEY, "document_type", "route")
    )
    decoded_df = decode_bodies(stream.read("bodies")).selectExpr(
        *BODY_KEY, "doc.root_name", "document_xml", "landed_at"
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        """Keep one row per new event and per distinct body. One shuffle covers both because only events have an ID."""
        body_key_expr = (
            f"IF(event_id IS NULL, struct({', '.join(BODY_KEY)}), NULL) AS body"
        )
        return new_events(
            batch_df.selectExpr("*", body_key_expr), also_by=["body"]
        ).drop("body")

    def attach_bodies(transaction: Transaction, batch_df: DataFrame) -> None:
        new_docs_df = batch_df.filter("event_id IS NULL").selectExpr(
            *decoded_df.columns
        )
        new_events_df = (
            batch_df.filter(inbox.HAS_BODY)
            .dropna(subset=BODY_KEY)
            .selectExpr("event_id", *BODY_KEY, "document_type")
        )
        docs_df = new_docs_df.unionByName(
            _read_prior_batch_documents(warehouse, new_events_df).join(
                new_docs_df, BODY_KEY, "left_anti"
            )
        )
        events_df = new_events_df.union(warehouse.read("waiting_events"))
        matched_df = lookup(events_df, docs_df, BODY_KEY, "inner").selectExpr(
            "*", "root_name IS NOT NULL AS readable"
        )
        transaction.update(
            "landed_documents",
            None,
            lambda unpartitioned_df: unpartitioned_df.unionByName(new_docs_df),
        )
        transaction.append("event_documents", matched_df)
        transaction.replace(
            "waiting_events", lookup(events_df, docs_df, BODY_KEY, "left_anti")
        )

    stream.run(
        counted_df.unionByName(decoded_df, allowMissingColumns=True),
        attach_bodies,
        reduce=deduplicate_batch,
    )
    return warehouse.read("event_documents").drop("document_xml")
