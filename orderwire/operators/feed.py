"""Transform raw mailbox feed pages into inbox rows and resume offsets."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from orderwire.functions.provider_payloads import parse_feed_page
from orderwire.operators.inbox import deduplicate_events
from orderwire.operators.keyed import aggregate, last_per_key, lookup
from orderwire.operators.payloads import json_verdict_expr
from orderwire.operators.scans import Transform, repartition_if_needed
from orderwire.sources.scratch import materialize


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``verdict`` and the ``last_event_id`` and ``entries`` from ``parse_feed_page``.

    The payload is retained only for pages that fail to parse.
    """
    return (
        repartition_if_needed(pages)
        .withColumn("_page", parse_feed_page("payload"))
        .selectExpr(
            "* EXCEPT (payload, _page)",
            f"{json_verdict_expr('payload', '_page IS NOT NULL')} AS verdict",
            "IF(_page IS NULL, payload, NULL) AS payload",
            "_page.*",
        )
    )


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per entry with its page's columns, pos, entry and event_id. An empty page still yields one row."""
    return parsed_pages.selectExpr(
        "* EXCEPT (entries)", "posexplode_outer(entries) AS (pos, entry)"
    ).selectExpr("*", "entry.event_id")


def explode_events(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``explode_pages`` rows that have an event id. ``box_id`` still refers to the polled mailbox."""
    return explode_pages(parsed_pages).filter("event_id IS NOT NULL")


def to_inbox_rows(entries: DataFrame) -> DataFrame:
    """Convert exploded entries to pending inbox rows."""
    return entries.selectExpr("entry.*", "false AS is_processed", "page_seq", "pos")


def filter_events_after_offset(entries: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """Return the entries after their mailbox's ``last_event_id``, or all of them if it is null or not found.

    Event ids are opaque, so each offset is first resolved to a feed position. The positions are materialized so
    Spark knows how few there are; otherwise it would shuffle all entries by mailbox, the most skewed key.
    """
    offsets = mailboxes.selectExpr("box_id", "last_event_id AS event_id")
    positions = aggregate(
        entries.join(offsets, ["box_id", "event_id"], "left_semi"),
        ["box_id"],
        "min(struct(page_seq, pos)) AS read_up_to",
    )
    return (
        lookup(entries, materialize(positions), ["box_id"])
        .filter("read_up_to IS NULL OR struct(page_seq, pos) > read_up_to")
        .drop("read_up_to")
    )


def get_new_entries(
    entries: DataFrame, mailboxes: DataFrame, find_known_ids: Transform
) -> DataFrame:
    """Return the first unread entry of each new event, with its feed position.

    ``find_known_ids`` takes the unread entries and returns the event ids to exclude.
    """
    unread = filter_events_after_offset(entries, mailboxes)
    return deduplicate_events(
        repartition_if_needed(unread), "entry", "landing", "landed_at"
    ).join(find_known_ids(unread), "event_id", "left_anti")


def advance_offsets(mailboxes: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Advance each mailbox to the offset reported by its latest page; ``page_seq`` identifies that page.

    A page without an offset, such as a failed fetch, leaves the stored offset (``previous_event_id``) unchanged.
    """
    page_offsets = parsed_pages.selectExpr(
        "box_id", "last_event_id AS announced", "page_seq", "true AS has_pages"
    )
    latest_offsets = last_per_key(
        page_offsets, ["box_id"], "announced IS NOT NULL, page_seq"
    )
    return mailboxes.join(latest_offsets, "box_id", "left").selectExpr(
        "* EXCEPT (last_event_id, announced, page_seq)",
        "last_event_id AS previous_event_id",
        "coalesce(announced, last_event_id) AS last_event_id",
        "IF(announced IS NULL, NULL, page_seq) AS page_seq",
        "announced IS NOT NULL AND announced IS DISTINCT FROM last_event_id AS moved",
    )


def rewind_offsets(
    mailboxes: DataFrame, entries: DataFrame, start_time: datetime
) -> DataFrame:
    """Rewind each mailbox's offset to just before its first entry at or after ``start_time`` (UTC if naive).

    The offset is null if no entry precedes that one. A mailbox without such an entry keeps its offset.
    ``entries`` only needs box_id, page_seq, pos, event_id and event_ts.
    """
    start_literal = f"TIMESTAMP '{(start_time if start_time.tzinfo else start_time.replace(tzinfo=UTC)).isoformat()}'"
    positions = entries.selectExpr(
        "box_id",
        "event_id",
        "struct(page_seq, pos) AS place",
        f"event_ts >= {start_literal} AS due",
    )
    cutoffs = materialize(
        aggregate(positions.filter("due"), ["box_id"], "min(place) AS cut")
    )
    rewound_offsets = aggregate(
        lookup(positions, cutoffs, ["box_id"], "inner"),
        ["box_id"],
        "max_by(event_id, place) FILTER (WHERE place < cut) AS earlier_event_id",
        "true AS rewound",
    )
    return mailboxes.join(rewound_offsets, "box_id", "left").selectExpr(
        "* EXCEPT (last_event_id, earlier_event_id, rewound)",
        "IF(rewound, earlier_event_id, last_event_id) AS last_event_id",
    )
