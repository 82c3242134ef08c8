"""Order fulfilment and supplier performance reports, based on stored documents."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.operators.history import with_document_history
from orderwire.operators.inbox import (
    EVENT_TIME_EXPR,
    EXCHANGE_COLUMNS,
    IS_EXCHANGE,
    get_exchange_times,
)
from orderwire.operators.keyed import aggregate, aggregate_as_scalar
from orderwire.operators.matching import IS_ORDER_ROW
from orderwire.operators.outbound import summarize_send_history
from orderwire.plans.queue import WorkQueue
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _read_orders_with_history(warehouse: Warehouse) -> DataFrame:
    return with_document_history(
        *map(warehouse.read, ["purchase_orders", "bodies", "registry"])
    )


def order_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each order's lifecycle stage: NOT_SENT, SENT, ANSWERED or DESPATCHED."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    stage_expr = """CASE WHEN advices > 0 THEN 'DESPATCHED' WHEN responses > 0 THEN 'ANSWERED'
                    WHEN messages > 0 THEN 'SENT' ELSE 'NOT_SENT' END"""
    return (
        _read_orders_with_history(warehouse)
        .join(summarize_send_history(warehouse.read("registry")), "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(responses, 0) AS responses",
            "coalesce(advices, 0) AS advices",
            "first_response_date",
            "first_despatch_date",
            "last_status",
            "days_late",
            f"{stage_expr} AS stage",
        )
    )


def supplier_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count answered, changed, rejected, despatched and on-time orders per supplier and order month."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    monthly_metrics = aggregate(
        _read_orders_with_history(warehouse),
        ["partner_id", "trunc(CAST(order_date AS DATE), 'MONTH') AS order_month"],
        "count(*) AS order_count",
        "count_if(responses > 0) AS answered",
        "count_if(was_changed) AS changed",
        "count_if(was_rejected) AS rejected",
        "count_if(advices > 0) AS despatched",
        "count_if(days_late <= 0) AS on_time",
        "avg(lead_days) AS mean_lead_days",
    )
    partner_names = warehouse.read("partners").selectExpr(
        "partner_id", "name AS partner_name"
    )
    return monthly_metrics.join(partner_names, "partner_id", "left").selectExpr(
        "partner_id",
        "order_month",
        "partner_name",
        "* EXCEPT (partner_id, order_month, partner_name)",
    )


def open_orders_by_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the count, value and maximum age of open orders per supplier and day.

    An order is open from its order date until it is despatched or rejected. Rather than being exploded into daily
    rows, each order adds a positive delta to a running total when it opens and a negative delta when it closes.
    Each supplier's window partition therefore holds one row per day, regardless of order volume.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    order_values = aggregate(
        warehouse.read("order_lines"), ["order_id"], "sum(net_sum) AS value"
    )
    orders = (
        _read_orders_with_history(warehouse)
        .join(order_values, "order_id", "left")
        .withColumn(
            "last_day",
            aggregate_as_scalar(
                warehouse.read("purchase_orders"), "CAST(max(order_date) AS DATE)"
            ),
        )
        .selectExpr(
            "partner_id",
            "coalesce(value, 0) AS value",
            "CAST(order_date AS DATE) AS opens",
            "least(first_despatch_date, first_rejection_date, date_add(last_day, 1)) AS closes",
        )
        .filter("opens < closes")
    )
    intervals = materialize(
        aggregate(
            orders,
            ["partner_id", "opens", "closes"],
            "count(*) AS orders",
            "sum(value) AS value",
        )
    )
    deltas = intervals.selectExpr(
        "partner_id",
        "stack(2, opens, orders, value, closes, -orders, -value) AS (day, orders, value)",
    )
    daily_deltas = aggregate(
        deltas.unionByName(
            _get_oldest_open_by_day(intervals), allowMissingColumns=True
        ),
        ["partner_id", "day"],
        "sum(orders) AS orders",
        "sum(value) AS value",
        "max(oldest_days) AS oldest_days",
    )
    window = "OVER (PARTITION BY partner_id ORDER BY day)"
    return daily_deltas.selectExpr(
        "partner_id",
        "day",
        f"sum(orders) {window} AS open_orders",
        f"sum(value) {window} AS open_value",
        "oldest_days",
    ).filter("open_orders > 0")


def _get_oldest_open_by_day(intervals: DataFrame) -> DataFrame:
    """Return (partner_id, day, oldest_days) for each day with an open order.

    Orders opened on a given day become the oldest once all earlier orders close, and remain so until they close.
    """
    preceding_window = "OVER (PARTITION BY partner_id ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        aggregate(intervals, ["partner_id", "opens"], "max(closes) AS closes")
        .selectExpr(
            "*", f"greatest(opens, max(closes) {preceding_window}) AS oldest_from"
        )
        .filter("oldest_from < closes")
        .selectExpr(
            "*",
            "explode(sequence(datediff(oldest_from, opens), datediff(closes, opens) - 1)) AS oldest_days",
        )
        .selectExpr("partner_id", "date_add(opens, oldest_days) AS day", "oldest_days")
    )


def approx_response_latency(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each supplier's p50, p90 and p99 latency in seconds, from sending an order to its first response."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    latencies = aggregate(
        get_exchange_times(
            WorkQueue(warehouse).events(
                EVENT_TIME_EXPR, *EXCHANGE_COLUMNS, meta_of=IS_EXCHANGE
            )
        ),
        ["circulation_id"],
        "(unix_micros(min(answered_at)) - unix_micros(min(sent_at))) / 1e6 AS seconds",
    ).filter("seconds >= 0")
    orders = aggregate(
        warehouse.read("registry").filter(IS_ORDER_ROW),
        ["circulation_id"],
        "max(coalesce(doc_id, doc_id_original)) AS order_id",
    )
    order_partners = (
        warehouse.read("purchase_orders").selectExpr("order_id", "partner_id").dropna()
    )
    return aggregate(
        latencies.join(orders, "circulation_id").join(order_partners, "order_id"),
        ["partner_id"],
        "count(*) AS answered",
        f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS at",
    ).selectExpr(
        "partner_id",
        "answered",
        "at[0] AS p50_seconds",
        "at[1] AS p90_seconds",
        "at[2] AS p99_seconds",
    )
