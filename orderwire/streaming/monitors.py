"""Streaming monitors of message traffic. Each incrementally updates a warehouse table and returns it."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import normalize_code, matches_code
from orderwire.functions.times import time_bucket_start
from orderwire.operators import documents
from orderwire.operators.inbox import (
    COPY_KEY,
    EVENT_TIME_EXPR,
    EXCHANGE_COLUMNS,
    IS_EXCHANGE,
    get_exchange_times,
    with_metadata,
)
from orderwire.operators.keyed import aggregate, last_per_key, lookup, semi_join
from orderwire.operators.matching import IS_ORDER_ROW
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Transaction, Warehouse
from orderwire.streaming.runner import Stream, merge_aggregates
from orderwire.vocabulary import (
    DELIVERED,
    INBOX_MESSAGE,
    OUTBOX_MESSAGE,
    READ_BY_PARTNER,
    UNDELIVERED,
)

_HOUR_START_EXPR = f"{time_bucket_start('event_ts', 3600)} AS hour_start"


def stream_hourly_event_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count events per mailbox, type and UTC hour. Late events are counted in their event-time hour."""
    stream = Stream(
        "stream_hourly_event_counts",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )

    def upsert_counts(transaction: Transaction, events: DataFrame) -> None:
        hourly_events = events.filter("event_ts IS NOT NULL").selectExpr(
            "*", _HOUR_START_EXPR, "1L AS event_count"
        )
        counts = merge_aggregates(
            transaction, "hourly_event_counts", hourly_events, event_count="sum"
        )
        transaction.upsert("hourly_event_counts", counts)

    raw_events = stream.read("inbox").selectExpr(
        *COPY_KEY,
        "box_id",
        f"{normalize_code('event_type')} AS event_type",
        EVENT_TIME_EXPR,
    )
    stream.run_on_new_events(raw_events, upsert_counts)
    return stream.warehouse.read("hourly_event_counts")


def stream_delivery_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each outbound message as SENT, FAILED, DELIVERED or READ. Notices may arrive out of order."""
    stream = Stream(
        "stream_delivery_state",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )
    milestones = {
        "sent_at": OUTBOX_MESSAGE,
        "delivered_at": DELIVERED,
        "read_at": READ_BY_PARTNER,
    }
    state_expr = """CASE WHEN read_at IS NOT NULL THEN 'READ' WHEN delivered_at IS NOT NULL THEN 'DELIVERED'
                    WHEN failures > 0 THEN 'FAILED' ELSE 'SENT' END"""

    def upsert_states(transaction: Transaction, events: DataFrame) -> None:
        notices = events.filter(
            "event_ts IS NOT NULL AND message_id IS NOT NULL"
        ).selectExpr(
            "message_id",
            *(
                f"IF({matches_code('event_type', event_type)}, event_ts, NULL) AS {column}"
                for column, event_type in milestones.items()
            ),
            f"IF({matches_code('event_type', UNDELIVERED)}, 1L, 0L) AS failures",
        )
        merged = merge_aggregates(
            transaction,
            "delivery_states",
            notices,
            **dict.fromkeys(milestones, "min"),
            failures="sum",
        )
        transaction.upsert(
            "delivery_states", merged.selectExpr("*", f"{state_expr} AS state")
        )

    is_notice = matches_code("event_type", *milestones.values(), UNDELIVERED)
    raw_events = with_metadata(stream.read("inbox"), is_notice).selectExpr(
        *COPY_KEY, "event_type", EVENT_TIME_EXPR, "meta.sent_message_id AS message_id"
    )
    stream.run_on_new_events(raw_events, upsert_states)
    return stream.warehouse.read("delivery_states")


def stream_unanswered_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deadline_hours: int = 24,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert on each sent order with no response within ``deadline_hours``: UNANSWERED or ANSWERED_LATE.

    Deadlines are compared with the maximum event time seen. An on-time response that arrives late retracts its alert.
    Each batch evaluates only the exchanges it updates, those that expire during it, and overdue ones previously
    missing from the registry. An order is therefore monitored even if ``record_provider_ids`` runs after its deadline.
    """
    stream = Stream(
        "stream_unanswered_alerts",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )
    deadline_expr = f"unix_micros(sent_at) + {deadline_hours * 3600 * 10**6:d}"

    def upsert_alerts(transaction: Transaction, events: DataFrame) -> None:
        prev_max_event_time = transaction.marks.get("alert_clock")
        max_event_time = _update_max_event_time(transaction, events)
        if max_event_time is None:
            return
        join_keys = ["circulation_id"]
        exchange_times = merge_aggregates(
            transaction,
            "circulation_times",
            get_exchange_times(events),
            sent_at="min",
            answered_at="min",
        )
        newly_expired = transaction.read("circulation_times").filter(
            "false"
            if prev_max_event_time is None
            else f"{deadline_expr} >= {prev_max_event_time} AND {deadline_expr} < {max_event_time}"
        )
        unregistered = transaction.read("unregistered_circulations")
        candidates = exchange_times.union(
            newly_expired.union(unregistered).join(
                exchange_times, join_keys, "left_anti"
            )
        )
        overdue = candidates.filter(
            f"{deadline_expr} < {max_event_time} AND (answered_at IS NULL OR unix_micros(answered_at) > {deadline_expr})"
        )
        registry = semi_join(
            transaction.near("registry", overdue.select(*join_keys)), overdue, join_keys
        )
        overdue_orders = semi_join(overdue, registry.filter(IS_ORDER_ROW), join_keys)
        registered_ids = registry.select(*join_keys).distinct()
        transaction.replace(
            "unregistered_circulations",
            overdue.join(registered_ids, join_keys, "left_anti"),
        )
        alert_type_expr = "IF(answered_at IS NULL, 'UNANSWERED', 'ANSWERED_LATE')"
        transaction.upsert("circulation_times", exchange_times)
        transaction.upsert(
            "unanswered_alerts",
            overdue_orders.selectExpr("*", f"{alert_type_expr} AS alert"),
            instead_of=candidates,
        )

    raw_events = with_metadata(stream.read("inbox"), IS_EXCHANGE).selectExpr(
        *COPY_KEY, EVENT_TIME_EXPR, *EXCHANGE_COLUMNS
    )
    stream.run_on_new_events(raw_events, upsert_alerts, woken_by=["registry"])
    return stream.warehouse.read("unanswered_alerts")


def _update_max_event_time(transaction: Transaction, events: DataFrame) -> int | None:
    """Update and return the maximum event time seen so far, in microseconds since the epoch."""
    times = [
        transaction.marks.get("alert_clock"),
        events.selectExpr("unix_micros(max(event_ts))").first()[0],
    ]
    transaction.marks["alert_clock"] = max(
        (time for time in times if time is not None), default=None
    )
    return transaction.marks["alert_clock"]


def stream_mailbox_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Group each mailbox's events into sessions that end after more than ``gap_minutes`` of inactivity.

    A session window would sort all of a busy mailbox's events in one task. Instead, events are pre-aggregated into
    time buckets one gap long, which cannot contain a session boundary, and merged with the stored sessions
    within one gap of the batch. A late event can therefore merge two sessions.
    """
    stream = Stream(
        "stream_mailbox_sessions",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )
    gap_micros = gap_minutes * 60 * 10**6
    window_spec = "PARTITION BY box_id ORDER BY first_ts"
    prev_end_expr = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    agg_funcs = {
        "first_ts": "min",
        "last_ts": "max",
        "event_count": "sum",
        "inbound_events": "sum",
    }

    def upsert_sessions(transaction: Transaction, events: DataFrame) -> None:
        bucketed_events = events.filter(
            "box_id IS NOT NULL AND event_ts IS NOT NULL"
        ).selectExpr(
            "box_id",
            f"{time_bucket_start('event_ts', gap_minutes * 60)} AS slot",
            "event_ts AS first_ts",
            "event_ts AS last_ts",
            "1L AS event_count",
            "IF(is_inbound, 1L, 0L) AS inbound_events",
        )
        agg_exprs = [
            f"{func}({column}) AS {column}" for column, func in agg_funcs.items()
        ]
        time_bounds = aggregate(
            bucketed_events,
            ["box_id"],
            f"unix_micros(min(first_ts)) - {gap_micros} AS low",
            f"unix_micros(max(last_ts)) + {gap_micros} AS high",
        )
        affected_sessions = lookup(
            transaction.read("mailbox_sessions"),
            materialize(time_bounds),
            ["box_id"],
            "inner",
        ).filter("unix_micros(last_ts) >= low AND unix_micros(first_ts) <= high")
        spans = (
            aggregate(bucketed_events, ["box_id", "slot"], *agg_exprs)
            .drop("slot")
            .unionByName(affected_sessions.drop("low", "high"))
            .selectExpr(
                "*",
                f"IF(unix_micros(first_ts) - unix_micros({prev_end_expr}) <= {gap_micros}, 0, 1) AS opens",
            )
            .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS session")
        )
        transaction.upsert(
            "mailbox_sessions",
            aggregate(spans, ["box_id", "session"], *agg_exprs),
            instead_of=affected_sessions,
        )

    raw_events = stream.read("inbox").selectExpr(
        *COPY_KEY,
        "box_id",
        EVENT_TIME_EXPR,
        f"{matches_code('event_type', INBOX_MESSAGE)} AS is_inbound",
    )
    stream.run_on_new_events(raw_events, upsert_sessions)
    return stream.warehouse.read("mailbox_sessions")


def stream_undelivered_spikes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    window_hours: int = 6,
    min_failures: int = 3,
    min_share: float = 0.2,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert on windows, sliding by one hour, whose delivery failure count and rate both reach their thresholds."""
    stream = Stream(
        "stream_undelivered_spikes",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )

    def upsert_spikes(transaction: Transaction, events: DataFrame) -> None:
        notices = events.filter(
            f"event_ts IS NOT NULL AND {matches_code('event_type', DELIVERED, UNDELIVERED)}"
        ).selectExpr(
            "box_id",
            _HOUR_START_EXPR,
            "1L AS notices",
            f"IF({matches_code('event_type', UNDELIVERED)}, 1L, 0L) AS failures",
        )
        hourly_counts = merge_aggregates(
            transaction, "hourly_notices", notices, notices="sum", failures="sum"
        )
        transaction.upsert("hourly_notices", hourly_counts)
        window_start_expr = f"window(hour_start, '{window_hours:d} hours', '1 hour').start AS window_start"
        affected_windows = materialize(
            hourly_counts.selectExpr(window_start_expr).distinct()
        )
        windows = aggregate(
            transaction.read("hourly_notices")
            .selectExpr("*", window_start_expr)
            .join(affected_windows, "window_start", "left_semi"),
            ["window_start"],
            "sum(notices) AS notices",
            "sum(failures) AS failures",
            "count(DISTINCT IF(failures > 0, box_id, NULL)) AS failing_boxes",
        ).selectExpr("*", "failures / notices AS failure_share")
        spikes = windows.filter(
            f"failures >= {min_failures:d} AND failure_share >= {min_share!r}D"
        )
        transaction.upsert("undelivered_spikes", spikes, instead_of=affected_windows)

    stream.run_on_new_events(
        stream.read("inbox").selectExpr(
            *COPY_KEY, "box_id", "event_type", EVENT_TIME_EXPR
        ),
        upsert_spikes,
    )
    return stream.warehouse.read("undelivered_spikes")


def stream_latest_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest confirmed price per supplier and GTIN. Late-arriving older quotes are ignored."""
    stream = Stream(
        "stream_latest_prices",
        Warehouse(spark, input_dir, output_dir),
        files_per_batch,
        interval,
    )
    quotes = documents.extract_price_quotes(stream.read("bodies"), "vat_rate")
    latest_quotes = last_per_key(
        quotes, ["sender_gln", "gtin"], "quote_day, message_id, line_pos"
    )
    stream.run(
        latest_quotes,
        lambda transaction, prices: transaction.upsert("latest_prices", prices),
    )
    return stream.warehouse.read("latest_prices")
