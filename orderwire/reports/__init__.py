"""Reports and data quality checks on the warehouse tables."""

from orderwire.reports.audits import (
    check_recipient,
    check_sender,
    duplicate_documents,
    line_amount_audit,
    shelf_life_check,
    unit_and_pack_audit,
)
from orderwire.reports.feed_health import (
    approx_distinct_circulations,
    event_schema_profile,
    feed_page_audit,
    late_event_report,
    reconcile_events_and_bodies,
)
from orderwire.reports.master_data import (
    gtin_check_digits,
    order_line_readiness,
    order_revision_lineage,
    product_identity_clusters,
    registry_conflicts,
)
from orderwire.reports.orders import (
    approx_response_latency,
    open_orders_by_day,
    order_lifecycle,
    supplier_scorecard,
)
from orderwire.reports.prices import (
    confirmed_price_history,
    order_price_vs_last_confirmed,
    price_outliers,
)
from orderwire.reports.runs import (
    conflicting_order_events,
    order_value_impact,
    outcome_rollup,
    pending_backlog_aging,
    stockout_risk,
)
from orderwire.reports.supply import (
    approx_frequent_changed_gtins,
    product_fill_rate,
    top_shorted_products,
)

__all__ = [
    "approx_distinct_circulations",
    "approx_frequent_changed_gtins",
    "approx_response_latency",
    "check_recipient",
    "check_sender",
    "confirmed_price_history",
    "conflicting_order_events",
    "duplicate_documents",
    "event_schema_profile",
    "feed_page_audit",
    "gtin_check_digits",
    "late_event_report",
    "line_amount_audit",
    "open_orders_by_day",
    "order_lifecycle",
    "order_line_readiness",
    "order_price_vs_last_confirmed",
    "order_revision_lineage",
    "order_value_impact",
    "outcome_rollup",
    "pending_backlog_aging",
    "price_outliers",
    "product_fill_rate",
    "product_identity_clusters",
    "reconcile_events_and_bodies",
    "registry_conflicts",
    "shelf_life_check",
    "stockout_risk",
    "supplier_scorecard",
    "top_shorted_products",
    "unit_and_pack_audit",
]
