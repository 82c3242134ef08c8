"""Jobs that track outgoing messages using the provider responses that the mailbox client lands in ``send_results``."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators import sending
from orderwire.operators.inbox import IS_OUTGOING
from orderwire.operators.keyed import lookup
from orderwire.plans.indexes import read_unindexed_payloads
from orderwire.plans.queue import WorkQueue
from orderwire.sources.scratch import materialize, scratch_scope
from orderwire.sources.warehouse import Transaction, Warehouse


def _load_send_attempts(transaction: Transaction) -> DataFrame:
    """Return all send attempts. New files are parsed and stored incrementally, so no response is parsed twice."""
    if transaction.new_files("send_results"):
        parsed_attempts = sending.parse_send_attempts(
            read_unindexed_payloads(transaction, "send_results")
        )
        new_attempts = parsed_attempts.join(
            transaction.read("send_attempts"), "attempt_seq", "left_anti"
        )
        transaction.append("send_attempts", materialize(new_attempts))
        transaction.mark_files_seen("send_results")
    return transaction.read("send_attempts")


def record_provider_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert provider-assigned ids into the registry, so that notices and responses can be matched to sent messages.

    Returns each registry row's ids, provider-reported send time and verdict: FILLED (set by this run), KEPT (already
    set), CONFLICT (inconsistent with every confirmation) or UNCONFIRMED. Stored ids are never overwritten. Each failed
    or conflicting attempt is written to the error log once. A confirmation that arrives before its registry row is
    retained and applied once the row exists.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    with warehouse.transaction("record_provider_ids") as transaction:
        attempts = _load_send_attempts(transaction)
        confirmed = materialize(
            sending.confirm_messages(warehouse.read("registry"), attempts)
        )
        logged_errors = warehouse.read("errors").filter("attempt_seq IS NOT NULL")
        transaction.upsert("registry", confirmed.filter("verdict = 'FILLED'"))
        errors = sending.build_attempt_errors(attempts, confirmed)
        transaction.append(
            "errors", errors.join(logged_errors, "attempt_seq", "left_anti")
        )
    send_times = sending.get_first_send_times(
        WorkQueue(warehouse).events(*sending.SEND_NOTICE_COLUMNS, meta_of=IS_OUTGOING)
    )
    return lookup(confirmed, send_times, sending.PROVIDER_IDS).select(
        "msg_id", *sending.PROVIDER_IDS, "verdict", "attempts", "attempt_seq", "sent_at"
    )


def queue_resends(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the resend queue: messages that the provider refused or could not deliver.

    The queue is rebuilt on every run, so each message appears at most once and is removed after delivery.
    Confirmations count whether or not ``record_provider_ids`` has recorded them yet.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    with scratch_scope(), warehouse.transaction("queue_resends") as transaction:
        confirmed = sending.confirm_messages(
            warehouse.read("registry"), _load_send_attempts(transaction)
        )
        events = WorkQueue(warehouse).events(
            *sending.DELIVERY_COLUMNS, meta_of=sending.IS_DELIVERY_EVENT
        )
        delivery_events = materialize(
            events.select("message_id", "is_failure", "answers").dropna(thresh=2)
        )
        transaction.replace(
            "resend_queue", sending.get_messages_to_resend(confirmed, delivery_events)
        )
    return warehouse.read("resend_queue")
