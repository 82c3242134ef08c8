"""Reports on the current run for operators and buyers. They compute the run without persisting its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwire.functions.codes import is_one_of
from orderwire.functions.times import utc_date
from orderwire.operators import effects
from orderwire.operators.inbox import EVENT_TIME_EXPR
from orderwire.operators.keyed import aggregate, lookup, aggregate_as_scalar
from orderwire.operators.running import add_running_aggregates
from orderwire.plans.run import Run
from orderwire.sources.warehouse import Warehouse
from orderwire.vocabulary import APPLIED_OUTCOMES, MESSAGE_FORMAT

_EVENT_DAY = utc_date("event_ts")


def pending_backlog_aging(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Count events left unprocessed by mailbox, outcome and age in days relative to the latest inbox event."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    latest_event_day = aggregate_as_scalar(
        run.queue.events(EVENT_TIME_EXPR), f"max({_EVENT_DAY})"
    )
    age_band_expr = """CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
                   WHEN age > 30 THEN '31+' ELSE 'unknown' END"""
    unprocessed = run.outcomes.filter("NOT processed").withColumn(
        "age", F.datediff(latest_event_day, F.expr(_EVENT_DAY))
    )
    return aggregate(
        unprocessed,
        ["box_id", "outcome", f"{age_band_expr} AS age_band"],
        "count(*) AS event_count",
        "min_by(event_id, seq) AS oldest_event_id",
        "min(event_ts) AS oldest_ts",
    )


def outcome_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Summarise the run by UTC day and outcome, with subtotals, a grand total and the failure rate."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    mailbox_counts = aggregate(
        run.outcomes,
        [f"{_EVENT_DAY} AS event_day", "outcome", "box_id"],
        "count(*) AS events",
        "count_if(NOT processed) AS failed",
    )
    return (
        mailbox_counts.cube("event_day", "outcome")
        .agg(
            F.expr(
                "elt(CAST(grouping_id() AS INT) + 1, 'day_outcome', 'day', 'outcome', 'total') AS level"
            ),
            F.expr("sum(events) AS event_count"),
            F.expr("sum(failed) AS failed_events"),
            F.expr("count(DISTINCT box_id) AS mailboxes"),
        )
        .selectExpr(
            "level", "* EXCEPT (level)", "failed_events / event_count AS failed_share"
        )
    )


def conflicting_order_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Find applied events that conflict with the same order's previous event, such as a despatch after a rejection."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    applied = run.outcomes.filter(is_one_of("outcome", APPLIED_OUTCOMES)).selectExpr(
        "order_id", "seq", "event_id", "outcome"
    )
    conflict_expr = """CASE
        WHEN outcome = 'DESPATCHED' AND previous.outcome = 'REJECTED' THEN 'DESPATCH_AFTER_REJECTION'
        WHEN outcome = 'DESPATCHED' AND previous.outcome = 'DESPATCHED' THEN 'REPEATED_DESPATCH'
        WHEN outcome IN ('CHANGED', 'REJECTED') AND previous.outcome = 'DESPATCHED' THEN 'ANSWER_AFTER_DESPATCH'
        WHEN outcome = 'REJECTED' AND previous.outcome = 'ACCEPTED' THEN 'REVERSED_ANSWER'
        WHEN outcome IN ('ACCEPTED', 'CHANGED') AND previous.outcome = 'REJECTED' THEN 'REVERSED_ANSWER' END"""
    return (
        add_running_aggregates(
            applied,
            ["order_id"],
            ["seq"],
            previous=("max", "struct(seq, event_id, outcome)"),
        )
        .selectExpr(
            "event_id",
            "order_id",
            "outcome",
            "previous.event_id AS previous_event_id",
            "previous.outcome AS previous_outcome",
            f"{conflict_expr} AS conflict",
        )
        .filter("conflict IS NOT NULL")
    )


def order_value_impact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Compare each changed order's value before and after the run.

    ``stale_net_sum`` is the amount remaining on zero-volume lines, since a rejected line keeps its amounts.
    """
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    changed_orders = run.outcomes.filter("outcome = 'CHANGED'").selectExpr("order_id")
    lines = lookup(
        run.start.read("order_lines"), changed_orders, ["order_id"], "left_semi"
    )
    # Union in the order ids so that an order with no lines still gets an all-zero result row.
    padded_lines = effects.apply_line_changes(lines, run.line_changes).unionByName(
        changed_orders, allowMissingColumns=True
    )
    return aggregate(
        padded_lines,
        ["order_id"],
        "count(line_id) AS line_count",
        "count_if(NOT (volume <=> old_volume AND price <=> old_price)) AS lines_changed",
        "try_sum(coalesce(old_volume * old_price, 0)) AS value_before",
        "try_sum(coalesce(volume * price, 0)) AS value_after",
        "try_sum(coalesce(old_net_sum, 0)) AS net_sum_before",
        "try_sum(coalesce(net_sum, 0)) AS net_sum_after",
        "try_sum(IF(volume = 0, coalesce(net_sum, 0), 0)) AS stale_net_sum",
    )


def stockout_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
    min_cover_days: int = 5,
) -> DataFrame:
    """Find lines reduced by the run whose stock plus delivery covers fewer than ``min_cover_days`` days."""
    run = Run(Warehouse(spark, input_dir, output_dir), message_format)
    at_risk_lines = effects.apply_line_changes(
        run.start.read("order_lines"), run.line_changes
    ).filter(
        f"""event_id IS NOT NULL AND volume < old_volume AND remains IS NOT NULL AND consumption_per_day > 0
            AND greatest(remains, 0) + volume < {min_cover_days:d} * consumption_per_day"""
    )
    order_stores = run.start.read("purchase_orders").selectExpr("order_id", "store_id")
    return at_risk_lines.join(order_stores, "order_id", "left").selectExpr(
        "line_id",
        "order_id",
        "store_id",
        "product_id",
        "old_volume - volume AS shortfall",
        "CAST((greatest(remains, 0) + old_volume) / consumption_per_day AS DOUBLE) AS cover_before",
        "CAST((greatest(remains, 0) + volume) / consumption_per_day AS DOUBLE) AS cover_after",
    )
