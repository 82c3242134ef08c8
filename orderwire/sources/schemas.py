"""The declared schema of every table. Nothing is inferred, or GTINs would turn into numbers."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import StructType

from orderwire.functions.codes import normalize_code
from orderwire.functions.times import parse_timestamp


@dataclass(frozen=True)
class Table:
    """Columns in DDL form, the key that upserts go by, and how the rows are laid out."""

    columns: str
    key: tuple[str, ...] = ()
    # Payloads that stay where they landed and are never changed.
    raw: bool = False
    # Tables that rows move on to, and that are read as part of this one.
    includes: tuple[str, ...] = ()
    # A column that names sub-folders, or one that the files are bucketed by.
    partition_by: str | None = None
    bucket_by: str | None = None
    # Once large, the table is partitioned by the day of the time ``period``. Without one, it may be ``dated_by`` a
    # column and the columns of other tables that this refers to.
    period: str | None = None
    dated_by: tuple[str, dict[str, str]] | None = None
    # The keys, each a tuple of columns or named expressions, by which its index finds a row's partition.
    found_by: tuple[tuple[str, ...], ...] = ()

    @property
    def is_dated(self) -> bool:
        return bool(self.period or self.dated_by)

    def indexed_as(self, names: list[str]) -> tuple[str, ...] | None:
        """The key among ``found_by`` whose parts have these ``names``, if any."""
        return next(
            (
                key
                for key in self.found_by
                if [part.split()[-1] for part in key] == names
            ),
            None,
        )


def _define_upsert_table(columns: str, key: tuple[str, ...], period: str) -> Table:
    return Table(columns, key, period=period, found_by=(key,))


# Documents name a registered order by its number and calendar date, and reports name a message by its id.
REGISTRY_ORDER_KEY_EXPRS = (
    f"{normalize_code('doc_name')} AS order_number",
    "CAST(doc_date AS DATE) AS order_day",
)
REGISTRY_MSG_KEY_EXPR = f"{normalize_code('msg_id')} AS msg_key"

_META_DDL = """STRUCT<message_id: STRING, circulation_id: STRING, message_format: STRING, document_type: STRING,
    sent_message_id: STRING, sent_circulation_id: STRING>"""
_INBOX_DDL = f"""event_id STRING, box_id STRING, party_id STRING, event_datetime STRING, event_type STRING,
    event_raw STRING, is_processed BOOLEAN, page_seq BIGINT, pos INT, document_xml STRING, meta {_META_DDL}"""
# The inbox columns that loads and runs fill in. Files that were written without them are read all the same.
RUN_COLUMNS = ("document_xml", "meta")
_LOCATION_DDL = "landing STRING, landed_at BIGINT"
_ENVELOPE_DDL = "message_id STRING, msg_id STRING, sender_gln STRING, recipient_gln STRING, document_type STRING"
_QUARANTINE_DDL = "source STRING, record_id STRING, verdict STRING, payload STRING"
_SEQ_DDL = """STRUCT<untimed: BOOLEAN, event_ts: TIMESTAMP, unboxed: BOOLEAN, box_id: STRING,
    page_seq: BIGINT, pos: INT>"""

# Tables that are found in the input folder.
INPUT_TABLES = {
    "event_pages": Table("page_seq BIGINT, box_id STRING, payload STRING", raw=True),
    "bodies": Table("message_id STRING, box_id STRING, payload STRING", raw=True),
    "send_results": Table(
        "attempt_seq BIGINT, msg_id STRING, box_id STRING, attempted_at TIMESTAMP_NTZ, http_status INT, payload STRING",
        raw=True,
    ),
    "inbox": Table(
        _INBOX_DDL,
        key=("page_seq", "pos", "event_id"),
        includes=("failed_events", "finished_events"),
        period=parse_timestamp("event_datetime"),
        found_by=(("page_seq", "pos", "event_id"),),
    ),
    "registry": Table(
        """msg_id STRING, doc_id STRING, doc_id_original STRING, doc_type STRING, doc_name STRING,
        doc_date TIMESTAMP_NTZ, message_id STRING, circulation_id STRING""",
        key=("msg_id",),
        period="doc_date",
        found_by=(
            ("msg_id",),
            (REGISTRY_MSG_KEY_EXPR,),
            ("doc_id",),
            REGISTRY_ORDER_KEY_EXPRS,
            ("circulation_id",),
        ),
    ),
    "purchase_orders": _define_upsert_table(
        """order_id STRING, status_code INT, name STRING, order_date TIMESTAMP_NTZ, due_date TIMESTAMP_NTZ,
        partner_id STRING, store_id STRING, previous_order_id STRING""",
        key=("order_id",),
        period="order_date",
    ),
    "order_lines": Table(
        """line_id STRING, order_id STRING, product_id STRING, unit_id STRING, state_code INT,
        identifier_code STRING, item_name STRING, article STRING, identifier_type_id STRING,
        remains DECIMAL(18,6), consumption_per_day DECIMAL(18,6), volume DECIMAL(18,6), price DECIMAL(30,10),
        net_sum DECIMAL(18,4), vat DECIMAL(18,3), vat_sum DECIMAL(18,4), edit_index INT, comment STRING,
        line_no INT""",
        key=("line_id",),
        dated_by=("order_id", {"purchase_orders": "order_id", "registry": "doc_id"}),
        found_by=(("order_id",),),
    ),
    "boxes": Table("box_id STRING, last_event_id STRING, gln STRING", key=("box_id",)),
    "partners": Table(
        "partner_id STRING, name STRING, gln STRING, box_id STRING", key=("partner_id",)
    ),
    "stores": Table(
        "store_id STRING, box_id STRING, name STRING, gln STRING", key=("store_id",)
    ),
    "buyers": Table(
        "box_id STRING, name STRING, invoicee_gln STRING, invoicee_name STRING, fallback_rank INT",
        key=("box_id",),
    ),
    "partner_items": Table(
        """item_id STRING, partner_id STRING, product_id STRING,
        identifiers ARRAY<STRUCT<identifier_type_id: STRING, code: STRING>>""",
        key=("item_id",),
    ),
    "products": Table(
        "product_id STRING, name STRING, category STRING", key=("product_id",)
    ),
    "measure_units": Table(
        "unit_id STRING, code STRING, rate DECIMAL(18,6)", key=("unit_id",)
    ),
    "edi_settings": Table(
        "gtin_type_id STRING, log_note_type_id STRING, order_object_type_id STRING, default_box_id STRING"
    ),
}

# Logs that processing runs append to.
_LOG_TABLES = {
    "outcomes": Table(
        f"""run_id BIGINT, event_id STRING, box_id STRING, outcome STRING, doc_id STRING, order_id STRING,
        processed BOOLEAN, seq {_SEQ_DDL}"""
    ),
    "notes": Table(
        """run_id BIGINT, event_id STRING, line_pos INT, note_id STRING, note_type_id STRING, order_id STRING,
        line_id STRING, value STRING, object_type_id STRING"""
    ),
    "status_history": Table(
        f"run_id BIGINT, event_id STRING, doc_id STRING, doc_type STRING, status_text STRING, seq {_SEQ_DDL}"
    ),
    "acknowledgements": Table(
        """run_id BIGINT, event_id STRING, box_id STRING, outcome STRING, state STRING, ack_text STRING,
        detail STRING, order_id STRING, message_id STRING"""
    ),
    "receipts": Table(
        """run_id BIGINT, event_id STRING, receipt_id STRING, order_id STRING, name STRING,
        receipt_date TIMESTAMP_NTZ, box_id STRING"""
    ),
    "receipt_lines": Table(
        """run_id BIGINT, receipt_id STRING, event_id STRING, line_id STRING, line_pos INT, receipt_line_id STRING,
        order_id STRING, gtin STRING, product_id STRING, volume DECIMAL(18,6), price DECIMAL(30,10),
        confirmed_quantity DECIMAL(18,6), despatched_quantity DECIMAL(18,6), verdict STRING, line_no INT,
        item_name STRING, unit_code STRING, rate DECIMAL(18,6)"""
    ),
    "receipt_queue": Table(
        "run_id BIGINT, receipt_id STRING, order_id STRING, box_id STRING"
    ),
    "errors": Table(
        """run_id BIGINT, event_id STRING, line_pos INT, outcome STRING, error_number INT, message STRING,
        event_raw STRING, msg_id STRING, attempt_seq BIGINT"""
    ),
    "audit_log": Table(
        "run_id BIGINT, event_id STRING, message_id STRING, order_id STRING, log_text STRING, log_xml STRING"
    ),
}

# Where events go once a run has seen them, and the indexes of the raw payloads.
_CONTROL_TABLES = {
    "failed_events": Table(
        f"""{_INBOX_DDL}, last_outcome STRING, lacks ARRAY<STRING>,
        message STRUCT<box_id: STRING, message_id: STRING, route: STRING, readable: BOOLEAN, origin_number: STRING,
            origin_date: STRING, status: STRING,
            lines: ARRAY<STRUCT<line_status: STRING, gtin: STRING, confirmed_quantity: STRING, net_price: STRING,
                net_amount: STRING, vat_rate: STRING, vat_amount: STRING>>,
            advice_number: STRING, despatched_at: TIMESTAMP_NTZ,
            advice_lines: ARRAY<STRUCT<gtin: STRING, despatched_quantity: STRING>>,
            sent_msg_id: STRING, report_text: STRING>""",
        key=("event_id",),
        period=parse_timestamp("event_datetime"),
        found_by=(("event_id",), ("explode(lacks) AS cure",)),
    ),
    "finished_events": Table(_INBOX_DDL),
    "finished_ids": Table("event_id STRING", bucket_by="event_id"),
    "inbox_archive": Table(f"{_INBOX_DDL}, event_day DATE", partition_by="event_day"),
    "body_index": Table(f"key BIGINT, {_LOCATION_DDL}", bucket_by="key"),
    "feed_index": Table(
        f"""box_id STRING, page_seq BIGINT, pos INT, event_id STRING, event_ts TIMESTAMP, last_event_id STRING,
        was_read BOOLEAN, {_LOCATION_DDL}"""
    ),
    "feed_positions": Table(
        "box_id STRING, last_event_id STRING, page_seq BIGINT, has_pages BOOLEAN"
    ),
    "send_attempts": Table(
        "attempt_seq BIGINT, msg_id STRING, box_id STRING, http_status INT, message_id STRING, circulation_id STRING"
    ),
}

# Tables that the other batch jobs write.
_DERIVED_TABLES = {
    "fetch_requests": Table(
        "kind STRING, box_id STRING, after_event_id STRING, message_id STRING, waiting_events BIGINT"
    ),
    "page_quarantine": Table(_QUARANTINE_DDL),
    "body_quarantine": Table(_QUARANTINE_DDL),
    "payload_quarantine": Table(_QUARANTINE_DDL),
    "conversion_quarantine": Table(_QUARANTINE_DDL),
    "converted_pages": Table("page_seq BIGINT, xml STRING"),
    "decoded_documents": Table(
        "event_id STRING, message_id STRING, state STRING, document_xml STRING"
    ),
    "response_headers": Table(
        f"""{_ENVELOPE_DDL}, number STRING, document_date STRING, status STRING, origin_number STRING,
        origin_date STRING"""
    ),
    "response_lines": Table(
        """message_id STRING, line_pos INT, status STRING, gtin STRING, internal_buyer_code STRING,
        internal_supplier_code STRING, serial_number STRING, order_line_number STRING, type_of_unit STRING,
        description STRING, comment STRING, ordered_quantity DECIMAL(18,6), ordered_unit STRING,
        confirmed_quantity DECIMAL(18,6), confirmed_unit STRING, one_place_quantity STRING,
        one_place_unit STRING, expire_date STRING, manufacturing_date STRING, net_price DECIMAL(18,6),
        net_price_with_vat DECIMAL(18,6), net_amount DECIMAL(18,6), excise_duty DECIMAL(18,6),
        vat_rate DECIMAL(18,6), vat_amount DECIMAL(18,6), amount DECIMAL(18,6)"""
    ),
    "advice_headers": Table(
        f"""{_ENVELOPE_DDL}, number STRING, despatched_at TIMESTAMP_NTZ, status STRING, origin_number STRING,
        origin_date STRING"""
    ),
    "export_queue": Table(
        "order_id STRING, reason STRING, earlier_messages BIGINT, box_id STRING"
    ),
    "resend_queue": Table(
        "msg_id STRING, doc_id STRING, doc_type STRING, reason STRING, failures BIGINT, box_id STRING"
    ),
    "held_orders": Table("order_id STRING, reason STRING, replaced_by STRING"),
    "outgoing_orders": Table(
        """msg_id STRING, order_id STRING, part INT, parts INT, reason STRING, from_box_id STRING, to_box_id STRING,
        line_count BIGINT, xml STRING"""
    ),
    "outgoing_replies": Table(
        """msg_id STRING, kind STRING, order_id STRING, event_id STRING, from_box_id STRING, to_box_id STRING,
        xml STRING"""
    ),
    "price_history": Table(
        """sender_gln STRING, gtin STRING, valid_from DATE, valid_to DATE, net_price DECIMAL(18,6),
        quoted_days BIGINT"""
    ),
}

# Tables that streams keep current.
_STREAMING_TABLES = {
    "detached_orders": _define_upsert_table(
        "order_number STRING, order_day DATE, doc_id STRING",
        key=("order_number", "order_day"),
        period="order_day",
    ),
    "unlisted_entries": Table(
        f"""page_seq BIGINT, box_id STRING, {_LOCATION_DDL}, verdict STRING, payload STRING, last_event_id STRING, pos INT,
        event_id STRING, entry STRUCT<event_id: STRING, box_id: STRING, party_id: STRING, event_datetime: STRING,
            event_type: STRING, event_raw: STRING, meta: {_META_DDL}>"""
    ),
    "landed_documents": _define_upsert_table(
        "box_id STRING, message_id STRING, root_name STRING, document_xml STRING, landed_at BIGINT",
        key=("box_id", "message_id"),
        period="timestamp_seconds(landed_at)",
    ),
    "waiting_events": Table(
        "event_id STRING, box_id STRING, message_id STRING, document_type STRING"
    ),
    "event_documents": Table(
        """event_id STRING, box_id STRING, message_id STRING, document_type STRING, readable BOOLEAN,
        root_name STRING, document_xml STRING"""
    ),
    "hourly_event_counts": _define_upsert_table(
        "box_id STRING, event_type STRING, hour_start TIMESTAMP, event_count BIGINT",
        key=("box_id", "event_type", "hour_start"),
        period="hour_start",
    ),
    "delivery_states": _define_upsert_table(
        """message_id STRING, sent_at TIMESTAMP, delivered_at TIMESTAMP, read_at TIMESTAMP, failures BIGINT,
        state STRING""",
        key=("message_id",),
        period="least(sent_at, delivered_at, read_at)",
    ),
    "circulation_times": _define_upsert_table(
        "circulation_id STRING, sent_at TIMESTAMP, answered_at TIMESTAMP",
        key=("circulation_id",),
        period="least(sent_at, answered_at)",
    ),
    "unregistered_circulations": Table(
        "circulation_id STRING, sent_at TIMESTAMP, answered_at TIMESTAMP"
    ),
    "unanswered_alerts": _define_upsert_table(
        "circulation_id STRING, sent_at TIMESTAMP, answered_at TIMESTAMP, alert STRING",
        key=("circulation_id",),
        period="sent_at",
    ),
    "mailbox_sessions": _define_upsert_table(
        "box_id STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, event_count BIGINT, inbound_events BIGINT",
        key=("box_id", "first_ts"),
        period="first_ts",
    ),
    "hourly_notices": _define_upsert_table(
        "hour_start TIMESTAMP, box_id STRING, notices BIGINT, failures BIGINT",
        key=("hour_start", "box_id"),
        period="hour_start",
    ),
    "undelivered_spikes": _define_upsert_table(
        "window_start TIMESTAMP, notices BIGINT, failures BIGINT, failure_share DOUBLE, failing_boxes BIGINT",
        key=("window_start",),
        period="window_start",
    ),
    "latest_prices": _define_upsert_table(
        """sender_gln STRING, gtin STRING, quote_day DATE, message_id STRING, net_price DECIMAL(18,6),
        vat_rate DECIMAL(18,6)""",
        key=("sender_gln", "gtin"),
        period="quote_day",
    ),
}


def get_index_table_name(table: str) -> str:
    """The table that lists, for the hash of each key of a partitioned ``table``, the days on which it has rows."""
    return f"{table}_index"


_INDEX_TABLE = Table("key BIGINT, period STRING", bucket_by="key")
TABLES = (
    INPUT_TABLES | _LOG_TABLES | _CONTROL_TABLES | _DERIVED_TABLES | _STREAMING_TABLES
)
TABLES |= {
    get_index_table_name(name): _INDEX_TABLE
    for name, table in TABLES.items()
    if table.is_dated
}


@cache
def schema_of(table: str) -> StructType:
    """The columns of ``table``; this needs an active session."""
    return StructType.fromDDL(TABLES[table].columns)
