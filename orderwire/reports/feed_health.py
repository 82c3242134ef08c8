"""Health metrics for the mailbox event feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwire.functions.codes import normalize_code
from orderwire.functions.json_tree import count_json_leaves
from orderwire.functions.times import utc_date
from orderwire.operators import feed
from orderwire.operators.bodies import BODY_KEY
from orderwire.operators.inbox import EVENT_TIME_EXPR, IS_INCOMING, with_stored_metadata
from orderwire.operators.keyed import aggregate
from orderwire.operators.running import add_running_aggregates
from orderwire.plans.queue import WorkQueue
from orderwire.sources.warehouse import Warehouse

# 2^14 registers give a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def feed_page_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    partition_filter: str | None = None,
) -> DataFrame:
    """Count each mailbox's failed and empty fetches, entries without an ID, and redelivered events.

    ``partition_filter`` is a predicate on the pages' partition columns, such as "day >= '2024-03-01'", used for
    partition pruning.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    entries = (
        feed.parse_pages(warehouse.landed("event_pages").rows(where=partition_filter))
        .selectExpr("page_seq", "box_id", "verdict", "entries.event_id AS ids")
        .dropDuplicates(["page_seq"])
        .selectExpr("*", "verdict = 'VALID' AND array_size(ids) = 0 AS is_empty")
        .selectExpr(
            "box_id", "verdict", "is_empty", "posexplode_outer(ids) AS (pos, event_id)"
        )
    )
    counts = aggregate(
        entries,
        ["box_id"],
        "count_if(coalesce(pos, 0) = 0) AS page_count",
        "count_if(verdict != 'VALID') AS failed_pages",
        "count_if(is_empty) AS empty_pages",
        "count(pos) AS entries",
        "count(pos) - count(event_id) AS entries_without_id",
        "count(DISTINCT event_id) AS distinct_events",
    )
    return counts.join(
        warehouse.read("boxes").selectExpr("box_id", "true AS listed"), "box_id", "left"
    ).selectExpr(
        "box_id",
        "listed IS TRUE AS listed",
        "* EXCEPT (box_id, listed)",
        "entries - entries_without_id - distinct_events AS redelivered",
    )


def event_schema_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the JSON paths of each event type, with first and last seen dates, to detect schema drift."""
    events = WorkQueue(Warehouse(spark, input_dir, output_dir)).events(
        "event_type", "event_raw", EVENT_TIME_EXPR
    )
    leaf_counts = events.select(
        F.expr(f"{normalize_code('event_type')} AS event_type"),
        F.expr(f"{utc_date('event_ts')} AS day"),
        count_json_leaves("event_raw").alias("found"),
    ).selectExpr("event_type", "day", "inline(found)")
    return aggregate(
        leaf_counts,
        ["event_type", "path", "kind"],
        "sum(leaves) AS leaves",
        "count(*) AS event_count",
        "min(day) AS first_day",
        "max(day) AS last_day",
    )


def reconcile_events_and_bodies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List incoming messages whose body must be refetched (NO_BODY, EMPTY_BODY) and orphaned bodies (NO_EVENT)."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    landed_events = feed.to_inbox_rows(
        feed.explode_events(feed.parse_pages(warehouse.read("event_pages")))
    )
    incoming_events = (
        WorkQueue(warehouse)
        .events("box_id", "meta.message_id", meta_of=IS_INCOMING)
        .selectExpr("event_id", *BODY_KEY)
        .union(
            with_stored_metadata(landed_events, IS_INCOMING).selectExpr(
                "event_id", "box_id", "meta.message_id"
            )
        )
    )
    bodies = warehouse.read("bodies").selectExpr(
        *BODY_KEY, "payload IS NOT NULL AS filled"
    )
    problem_expr = """CASE WHEN event_count = 0 THEN 'NO_EVENT' WHEN filled IS NULL THEN 'NO_BODY'
                      WHEN NOT filled THEN 'EMPTY_BODY' END"""
    return (
        aggregate(
            incoming_events.unionByName(bodies, allowMissingColumns=True),
            BODY_KEY,
            "count(DISTINCT event_id) AS event_count",
            "bool_or(filled) AS filled",
        )
        .selectExpr(*BODY_KEY, f"{problem_expr} AS problem", "event_count")
        .dropna()
    )


def late_event_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the number of out-of-order events and their maximum lateness for each mailbox."""
    events = WorkQueue(Warehouse(spark, input_dir, output_dir)).events(
        "box_id", EVENT_TIME_EXPR
    )
    event_times = events.selectExpr(
        "box_id", "page_seq", "pos", "unix_micros(event_ts) AS micros"
    )
    return aggregate(
        add_running_aggregates(
            event_times, ["box_id"], ["page_seq", "pos"], newest=("max", "micros")
        ),
        ["box_id"],
        "count(*) AS event_count",
        "count_if(micros IS NULL) AS untimed_events",
        "count_if(newest > micros) AS late_events",
        "count_if(newest - micros > 3600000000) AS late_over_hour",
        "greatest(max(newest - micros), 0) DIV 1000000 AS max_late_seconds",
    )


def approx_distinct_circulations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active document exchanges per mailbox and UTC week, per mailbox, per week and in total.

    Events are aggregated into one HyperLogLog sketch per mailbox and week; the rollups are unions of those sketches.
    """
    circulation_id_expr = (
        "coalesce(meta.circulation_id, meta.sent_circulation_id) AS circulation_id"
    )
    queue = WorkQueue(Warehouse(spark, input_dir, output_dir))
    weekly_sketches = aggregate(
        queue.events(
            "box_id", EVENT_TIME_EXPR, circulation_id_expr, meta_of="true"
        ).dropna(),
        ["box_id", f"trunc({utc_date('event_ts')}, 'WEEK') AS week_start"],
        "count(*) AS event_count",
        f"hll_sketch_agg(xxhash64(circulation_id), {_SKETCH_SIZE_LOG2}) AS sketch",
    )
    return (
        weekly_sketches.cube("box_id", "week_start")
        .agg(
            F.expr(
                "elt(CAST(grouping_id() AS INT) + 1, 'box_week', 'box', 'week', 'total') AS level"
            ),
            F.expr("sum(event_count) AS event_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS circulations"),
        )
        .selectExpr("level", "box_id", "week_start", "event_count", "circulations")
    )
