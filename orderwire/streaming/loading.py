"""Streaming page ingestion into an inbox that other jobs may also write to.

The streaming state counts occurrences of each event ID, so a micro-batch can deduplicate events without reading any
history. Events stored by other jobs enter that state as *seeds*: a second source to which the known event IDs are
written on startup if the state is stale.
"""

from pyspark.sql import DataFrame

from orderwire.operators import feed, inbox
from orderwire.operators.keyed import aggregate, semi_join
from orderwire.plans import indexes
from orderwire.plans.ingest import record_pages
from orderwire.plans.queue import EVENT_KEY, WorkQueue
from orderwire.sources.files import HadoopPath
from orderwire.sources.warehouse import TableReader, Transaction
from orderwire.streaming.runner import Stream, with_occurrence_counts

_SEED_SCHEMA = "event_id STRING, seeded_at BIGINT"


def _is_state_stale(reader: TableReader, stream: Stream) -> bool:
    """Return whether the inbox may contain events that are missing from the streaming state."""
    seeded_at = reader.marks.get("seeded_at", {}).get(stream.name)
    if seeded_at is None:
        return reader.is_stored("inbox")
    return any(
        commit > seeded_at
        for job, commit in reader.marks["last_loads"].items()
        if job != stream.name
    )


def _read_seed_stream(stream: Stream) -> DataFrame:
    warehouse = stream.warehouse
    seed_dir = stream.warehouse.path(f"_streams/{stream.name}-seeds")
    commit_dir = f"{seed_dir}/{warehouse.commit}"
    if (
        _is_state_stale(warehouse, stream)
        and not HadoopPath(warehouse.spark, f"{commit_dir}/_SUCCESS").exists()
    ):
        known_ids_df = (
            WorkQueue(warehouse)
            .known()
            .selectExpr("event_id", f"{warehouse.commit}L AS seeded_at")
        )
        known_ids_df.write.parquet(commit_dir, mode="append")
    return warehouse.spark.readStream.schema(_SEED_SCHEMA).parquet(
        f"{seed_dir}/*/*.parquet"
    )


def read_entry_stream(stream: Stream) -> DataFrame:
    """Stream entries from pages no other job has read, with occurrence counts and a row per seed ``seeded_at``."""
    warehouse = stream.warehouse
    pages_df = stream.read("event_pages")
    seeds_df = _read_seed_stream(stream)
    if set(warehouse.marks.get("last_loads", ())) - {stream.name}:
        pages_df = pages_df.join(
            indexes.get_indexed_page_seqs(warehouse), "page_seq", "left_anti"
        )
    entries_df = feed.explode_pages(feed.parse_pages(pages_df))
    return with_occurrence_counts(
        entries_df.unionByName(seeds_df, allowMissingColumns=True)
    )


def load_batch(
    stream: Stream, transaction: Transaction, batch_df: DataFrame
) -> DataFrame:
    """Record a micro-batch from ``read_entry_stream`` and return its new inbox rows for the caller to append.

    Entries are buffered in ``unlisted_entries`` until their mailbox is listed in ``boxes``. The inbox starts empty if
    no job has written to it.
    """
    warehouse = stream.warehouse
    seeded_at = transaction.marks.setdefault("seeded_at", {})
    if not warehouse.is_stored("inbox"):
        transaction.clear("inbox")
        seeded_at[stream.name] = warehouse.commit
    elif (
        _is_state_stale(warehouse, stream)
        and (seed_commit := batch_df.selectExpr("max(seeded_at)").first()[0])
        is not None
    ):
        seeded_at[stream.name] = seed_commit

    boxes_df = warehouse.read("boxes").select("box_id")
    buffered_df = warehouse.read("unlisted_entries")
    incoming_df = batch_df.filter("page_seq IS NOT NULL").select(*buffered_df.columns)
    eligible_df = incoming_df.union(buffered_df).join(boxes_df, "box_id", "left_semi")
    if (
        has_backfill := warehouse.is_stored("unlisted_entries")
        and not buffered_df.join(boxes_df, "box_id", "left_semi").isEmpty()
    ):
        transaction.update(
            "unlisted_entries",
            boxes_df,
            lambda df: df.join(boxes_df, "box_id", "left_anti"),
        )
    transaction.append(
        "unlisted_entries", incoming_df.join(boxes_df, "box_id", "left_anti")
    )

    seen_df = aggregate(
        batch_df, EVENT_KEY, "max(copies_so_far) > count(page_seq) AS before"
    ).filter("before")
    loaded_df = seen_df.select(*EVENT_KEY)
    # Only an inbox lookup can tell what another job has just loaded, or whether a buffered event was already loaded.
    transaction.marks.setdefault("last_loads", {})
    is_stale = _is_state_stale(transaction, stream)
    unverified_df = (
        eligible_df if is_stale else semi_join(buffered_df, eligible_df, EVENT_KEY)
    ).select(*EVENT_KEY)
    if warehouse.is_stored("inbox") and not unverified_df.isEmpty():
        loaded_df = loaded_df.join(unverified_df, EVENT_KEY, "left_anti").union(
            WorkQueue(warehouse).known(unverified_df)
        )
    if is_stale or has_backfill:
        eligible_df = indexes.filter_unindexed_pages(warehouse, eligible_df)

    record_pages(
        transaction, stream.name, eligible_df.selectExpr("*", "true AS was_read")
    )
    deduplicated_df = inbox.deduplicate_events(
        eligible_df.filter("event_id IS NOT NULL"), "entry"
    )
    return feed.to_inbox_rows(deduplicated_df.join(loaded_df, EVENT_KEY, "left_anti"))
