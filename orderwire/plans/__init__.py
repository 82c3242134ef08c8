"""Batch jobs for ingestion, extraction, processing and export."""

from orderwire.plans.changes import (
    gate_changed_responses,
    line_coverage_by_buyer_code,
    line_coverage_by_gtin,
    match_by_catalog,
    suggest_lines_by_description,
    supplier_line_changes,
)
from orderwire.plans.confirmations import queue_resends, record_provider_ids
from orderwire.plans.exports import (
    export_order_messages,
    export_receipts_and_reports,
    reexport_queue,
    resolve_partner_mailboxes,
    run_exchange_cycle,
)
from orderwire.plans.extraction import (
    convert_json_to_xml,
    decode_message_bodies,
    despatch_advice_headers,
    match_documents_to_orders,
    order_response_headers,
    order_response_lines,
    route_inbox_events,
    status_report_items,
    validate_payloads,
)
from orderwire.plans.ingest import (
    advance_mailbox_offsets,
    compact_inbox,
    ingest_events,
    list_fetch_requests,
    rewind_mailboxes,
)
from orderwire.plans.processing import (
    drain_backlog_with_reexport,
    ingest_and_process,
    mark_processed,
    process_events,
    retry_pending_events,
)
from orderwire.plans.stepwise import (
    apply_line_changes,
    apply_order_status,
    change_acknowledgements,
    create_goods_receipts,
    detach_registry,
    document_status_history,
    goods_receipt_lines,
    match_outbox_events,
    message_audit_log,
    queue_acknowledgements,
    revise_order_lines,
    revise_orders,
    write_change_notes,
    write_error_log,
)

__all__ = [
    "advance_mailbox_offsets",
    "apply_line_changes",
    "apply_order_status",
    "change_acknowledgements",
    "compact_inbox",
    "convert_json_to_xml",
    "create_goods_receipts",
    "decode_message_bodies",
    "despatch_advice_headers",
    "detach_registry",
    "document_status_history",
    "drain_backlog_with_reexport",
    "export_order_messages",
    "export_receipts_and_reports",
    "gate_changed_responses",
    "goods_receipt_lines",
    "ingest_and_process",
    "ingest_events",
    "line_coverage_by_buyer_code",
    "line_coverage_by_gtin",
    "list_fetch_requests",
    "mark_processed",
    "match_by_catalog",
    "match_documents_to_orders",
    "match_outbox_events",
    "message_audit_log",
    "order_response_headers",
    "order_response_lines",
    "process_events",
    "queue_acknowledgements",
    "queue_resends",
    "record_provider_ids",
    "reexport_queue",
    "resolve_partner_mailboxes",
    "retry_pending_events",
    "revise_order_lines",
    "revise_orders",
    "rewind_mailboxes",
    "route_inbox_events",
    "run_exchange_cycle",
    "status_report_items",
    "suggest_lines_by_description",
    "supplier_line_changes",
    "validate_payloads",
    "write_change_notes",
    "write_error_log",
]
