"""Ingest landed feed pages into the inbox and compact the inbox."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.times import parse_timestamp, utc_date
from orderwire.operators import feed
from orderwire.operators.bodies import BODY_KEY
from orderwire.operators.inbox import FEED_ORDER, HAS_BODY
from orderwire.operators.keyed import (
    aggregate,
    first_per_key,
    lookup,
    lookup_null_safe,
    aggregate_as_scalar,
)
from orderwire.operators.payloads import build_quarantine_rows
from orderwire.plans import indexes
from orderwire.plans.queue import EVENT_KEY, WorkQueue
from orderwire.sources.schemas import RUN_COLUMNS
from orderwire.sources.scratch import materialize, scratch_scope
from orderwire.sources.warehouse import TableReader, Transaction, Warehouse
from orderwire.vocabulary import MESSAGE_FORMAT

_OFFSET_COLUMNS = ["box_id", "last_event_id"]
_IS_PAGE_START = "was_read AND coalesce(pos, 0) = 0"


def _read_mailbox_offsets(tables: TableReader) -> DataFrame:
    """Return each mailbox's offset, with ``is_own``, ``has_pages`` and ``page_seq`` set if a load wrote it."""
    positions = tables.read("feed_positions").selectExpr("*", "true AS is_own")
    return lookup_null_safe(
        tables.read("boxes").select(*_OFFSET_COLUMNS), positions, _OFFSET_COLUMNS
    )


def record_pages(
    transaction: Transaction,
    job: str,
    entries: DataFrame,
    replay_entries: DataFrame | None = None,
) -> None:
    """Write the offsets, feed index and quarantine rows for exploded pages that have a ``was_read`` column.

    The index rows in ``replay_entries`` also count toward the offsets. A late-arriving page never rewinds an offset.
    """
    pages = (
        _read_mailbox_offsets(transaction)
        .filter("has_pages")
        .select(*_OFFSET_COLUMNS, "page_seq")
    )
    for source in filter(None, [entries, replay_entries]):
        pages = pages.union(source.filter(_IS_PAGE_START).select(*pages.columns))
    mailboxes = feed.advance_offsets(transaction.read("boxes"), pages)
    transaction.replace("boxes", mailboxes)
    transaction.replace("feed_positions", mailboxes)
    invalid_entries = entries.filter("was_read AND verdict != 'VALID'")
    transaction.append(
        "page_quarantine",
        build_quarantine_rows(invalid_entries, "event_pages", "page_seq"),
    )
    indexes.index_entries(transaction, entries)
    transaction.marks.setdefault("last_loads", {})[job] = transaction.commit


def _get_entries_to_replay(
    warehouse: Warehouse, offsets: DataFrame
) -> DataFrame | None:
    """Return the feed index rows of mailboxes added, or whose offset was reset, since the last load, or ``None``."""
    changed_mailboxes = offsets.filter("is_own IS NULL").select("box_id")
    if not warehouse.is_stored("feed_index") or changed_mailboxes.isEmpty():
        return None
    return warehouse.read("feed_index").join(
        materialize(changed_mailboxes), "box_id", "left_semi"
    )


def _load_indexed_entry_content(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Fill in the content of the ``entries`` that come from the feed index by reparsing their pages."""
    entries = materialize(entries)
    indexed_entries = entries.filter("entry IS NULL")
    join_keys = ["page_seq", "pos"]
    reparsed = feed.explode_events(
        feed.parse_pages(indexes.lookup_indexed_pages(warehouse, indexed_entries))
    )
    reparsed = reparsed.join(indexed_entries, join_keys, "left_semi").dropDuplicates(
        join_keys
    )
    return entries.filter("entry IS NOT NULL").union(reparsed.select(*entries.columns))


def ingest(warehouse: Warehouse) -> DataFrame:
    """Commit one incremental load and return the inbox rows it added.

    Parses the pages in new files, regardless of their sequence numbers. Externally set offsets, whether initial or
    changed later, are looked up in those pages and in the feed index. An older page is reparsed only if an event
    after such an offset is missing from the inbox, or parsed for the first time if its mailbox is newly listed.
    """
    with scratch_scope(), warehouse.transaction("ingest_events") as transaction:
        offsets = _read_mailbox_offsets(warehouse)
        pages = indexes.filter_unindexed_pages(
            warehouse, indexes.read_unindexed_payloads(warehouse, "event_pages")
        )
        if replay_entries := _get_entries_to_replay(warehouse, offsets):
            unread_pages = lookup(
                replay_entries.filter("NOT was_read"),
                replay_entries.filter(_IS_PAGE_START),
                ["page_seq"],
                "left_anti",
            )
            pages = pages.union(
                indexes.lookup_indexed_pages(warehouse, materialize(unread_pages))
            )
        pages = pages.join(
            warehouse.read("boxes").selectExpr("box_id", "true AS listed"),
            "box_id",
            "left",
        ).selectExpr(
            "* EXCEPT (listed, payload)",
            "listed IS TRUE AS was_read",
            "IF(listed, payload, NULL) AS payload",
        )
        entries = materialize(feed.explode_pages(feed.parse_pages(pages)))

        candidates = (
            entries.unionByName(replay_entries, allowMissingColumns=True)
            if replay_entries
            else entries
        )
        unresolved_offsets = offsets.filter("has_pages IS NOT TRUE")
        new_entries = feed.get_new_entries(
            candidates.filter("event_id IS NOT NULL"),
            unresolved_offsets,
            WorkQueue(warehouse).known,
        )
        if replay_entries:
            new_entries = _load_indexed_entry_content(warehouse, new_entries)
        transaction.append("inbox", feed.to_inbox_rows(new_entries))
        record_pages(transaction, "ingest_events", entries, replay_entries)
        transaction.mark_files_seen("event_pages")
    return transaction.written("inbox")


def ingest_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load newly landed pages into the inbox, resuming each mailbox from its offset.

    Returns the new events. Events, offsets and quarantined pages are committed atomically, so an interrupted load
    loses no data and reruns are idempotent. Pages of unlisted mailboxes are deferred until the mailbox is listed,
    late-arriving pages are still loaded, and externally changed offsets are honoured.
    """
    return ingest(Warehouse(spark, input_dir, output_dir)).drop(*RUN_COLUMNS)


def rewind_mailboxes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    to: datetime = datetime(2024, 3, 20),
) -> DataFrame:
    """Run a normal load, rewind the offsets to the timestamp ``to``, and load again to backfill skipped events.

    Returns the events added by either load, each with the starting offset of its page's mailbox. Existing events
    are not duplicated and keep their flags. Each of the three steps commits separately and is safe to rerun.
    The new offsets come from the feed index, and only pages containing a backfilled event are reparsed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)

    def run_load(load_number: int) -> DataFrame:
        offsets = warehouse.read("boxes").selectExpr(
            "box_id", "last_event_id AS offset_event_id"
        )
        new_events = ingest(warehouse)
        pages = (
            warehouse.read("feed_index")
            .filter(_IS_PAGE_START)
            .select("page_seq", "box_id")
            .distinct()
        )
        page_offsets = pages.join(offsets, "box_id").drop("box_id")
        return new_events.join(page_offsets, "page_seq").selectExpr(
            "*", f"{load_number} AS loaded_in_run"
        )

    first_load = run_load(1)
    with scratch_scope(), warehouse.transaction("rewind_mailboxes") as transaction:
        entries = warehouse.read("feed_index").filter("event_id IS NOT NULL")
        transaction.replace(
            "boxes", feed.rewind_offsets(warehouse.read("boxes"), entries, to)
        )
        transaction.clear("feed_positions")
    return first_load.union(run_load(2)).select(
        "event_id", "loaded_in_run", "box_id", "page_seq", "pos", "offset_event_id"
    )


def advance_mailbox_offsets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Advance each mailbox's offset to the one reported by its latest valid page.

    ``ingest_events`` already does this; run it separately for events that were loaded by other means.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    mailboxes = materialize(
        feed.advance_offsets(
            warehouse.read("boxes"), feed.parse_pages(warehouse.read("event_pages"))
        )
    )
    with warehouse.transaction("advance_mailbox_offsets") as transaction:
        transaction.replace("boxes", mailboxes)
    return mailboxes.selectExpr(
        "box_id", "previous_event_id", "last_event_id", "page_seq", "moved"
    )


def list_fetch_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Write and return the next fetch requests for the mailbox client.

    Emits a PAGE request per mailbox, starting after its offset, and a BODY request per pending message in a
    supported format whose body has not landed, with the number of events waiting for it.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    page_requests = warehouse.read("boxes").selectExpr(
        "'PAGE' AS kind", "box_id", "last_event_id AS after_event_id"
    )
    pending_events = (
        WorkQueue(warehouse)
        .route_pending(message_format)
        .filter(HAS_BODY)
        .dropna(subset=BODY_KEY)
    )
    required_bodies = materialize(
        aggregate(
            pending_events, BODY_KEY, "'BODY' AS kind", "count(*) AS waiting_events"
        )
    )
    body_requests = required_bodies.join(
        indexes.read_candidate_bodies(warehouse, required_bodies)
        .selectExpr(*BODY_KEY)
        .distinct(),
        BODY_KEY,
        "left_anti",
    )
    return warehouse.save(
        "fetch_requests",
        page_requests.unionByName(body_requests, allowMissingColumns=True),
    )


def compact_inbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keep_days: int = 70,
) -> DataFrame:
    """Deduplicate the inbox and move old processed events to an archive partitioned by day.

    Processed events are archived once they are more than ``keep_days`` days older than the latest event date.
    Returns each event's storage tier and its row count before deduplication. Archived events still count as known
    and finished and are included in reports. Duplicates that arrive after archiving are dropped.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    queue = WorkQueue(warehouse)
    finished_ids = warehouse.read("finished_ids")
    inbox_rows = queue.described(queue.open_copies).unionByName(
        warehouse.read("finished_events"), allowMissingColumns=True
    )
    archived_ids = (
        warehouse.read("inbox_archive")
        .selectExpr("event_id", "true AS in_archive")
        .distinct()
    )
    dedup_order = f"{FEED_ORDER}, is_processed IS FALSE, last_outcome IS NULL"
    events = materialize(
        first_per_key(inbox_rows, EVENT_KEY, dedup_order, "count(*) AS copies")
        .join(
            finished_ids.selectExpr("event_id", "true AS was_finished"),
            EVENT_KEY,
            "left",
        )
        .join(archived_ids, EVENT_KEY, "left")
        .selectExpr(
            "*",
            f"{utc_date(parse_timestamp('event_datetime'))} AS event_day",
            "is_processed IS FALSE AND was_finished IS NULL AS is_pending",
            "in_archive IS TRUE AND NOT is_pending AS was_archived",
        )
    )
    is_past_retention = (
        f"is_processed AND datediff(newest_day, event_day) > {keep_days:d}"
    )
    tiered_events = events.withColumn(
        "newest_day", aggregate_as_scalar(events, "max(event_day)")
    ).selectExpr(
        "*", f"IF(was_archived OR {is_past_retention}, 'archive', 'live') AS tier"
    )
    newly_archived = tiered_events.filter("tier = 'archive' AND NOT was_archived")
    newly_finished = events.filter("NOT is_pending AND was_finished IS NULL").select(
        *EVENT_KEY
    )
    with warehouse.transaction("compact_inbox") as transaction:
        transaction.replace(
            "inbox", events.filter("is_pending AND last_outcome IS NULL")
        )
        transaction.replace(
            "failed_events", events.filter("is_pending AND last_outcome IS NOT NULL")
        )
        transaction.replace(
            "finished_events", tiered_events.filter("NOT is_pending AND tier = 'live'")
        )
        transaction.replace("finished_ids", finished_ids.union(newly_finished))
        transaction.append(
            "inbox_archive", newly_archived.hint("rebalance", "event_day")
        )
    return tiered_events.selectExpr(
        "event_id", "page_seq", "pos", "is_processed", "copies", "event_day", "tier"
    )
