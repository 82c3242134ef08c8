"""Jobs that parse raw payloads into typed tables, one layer at a time. None of them modifies orders."""

from pyspark.sql import DataFrame, SparkSession

from orderwire.functions.codes import quote
from orderwire.operators import documents, inbox, matching, payloads
from orderwire.operators.bodies import MESSAGE_KEY, decode_bodies, get_requested_bodies
from orderwire.operators.keyed import aggregate, lookup
from orderwire.operators.scans import parse_and_deduplicate
from orderwire.plans.indexes import read_candidate_bodies
from orderwire.plans.queue import WorkQueue
from orderwire.sources.scratch import materialize, scratch_scope
from orderwire.sources.warehouse import Warehouse
from orderwire.vocabulary import MESSAGE_FORMAT


def validate_payloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landed: str | None = None,
) -> DataFrame:
    """Classify landed pages and bodies as VALID, NON_OBJECT or MALFORMED, and quarantine the invalid ones.

    ``landed`` is an optional partition filter, such as "day >= '2024-03-01'". Other partitions are not read.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    pages, bodies = (
        payloads.validate_payloads(
            warehouse.landed(table).rows(where=landed)
        ).selectExpr(
            f"{quote(table)} AS source",
            f"CAST({key} AS STRING) AS record_id",
            "verdict",
            "IF(verdict = 'VALID', NULL, payload) AS payload",
        )
        for table, key in [("event_pages", "page_seq"), ("bodies", "message_id")]
    )
    validation_results = materialize(
        aggregate(pages.union(bodies), pages.columns, "count(*) AS copies")
    )
    warehouse.save(
        "payload_quarantine", validation_results.filter("verdict != 'VALID'")
    )
    return validation_results.drop("payload")


def convert_json_to_xml(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landed: str | None = None,
) -> DataFrame:
    """Convert each landed page to XML for XML-only consumers, and quarantine pages that fail to convert.

    ``landed`` filters partitions as in ``validate_payloads``. For any other JSON column, use
    ``operators.payloads.json_to_xml``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)

    def convert(pages: DataFrame) -> DataFrame:
        return payloads.json_to_xml(pages).selectExpr(
            "page_seq", "xml", "IF(xml IS NULL, payload, NULL) AS payload"
        )

    with scratch_scope(), warehouse.transaction("convert_json_to_xml") as transaction:
        converted = materialize(
            parse_and_deduplicate(
                warehouse.landed("event_pages").rows(where=landed),
                ["page_seq"],
                convert,
            )
        )
        quarantined = payloads.build_quarantine_rows(
            converted.filter("xml IS NULL"),
            "event_pages",
            "page_seq",
            "'UNCONVERTIBLE'",
        )
        transaction.replace("converted_pages", converted)
        transaction.replace("conversion_quarantine", quarantined)
    return warehouse.read("converted_pages")


def route_inbox_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Return the route of each pending event based on its envelope, without reading message bodies."""
    return (
        WorkQueue(Warehouse(spark, input_dir, output_dir))
        .route_pending(message_format)
        .selectExpr(
            "event_id",
            "event_ts",
            "message_id",
            "circulation_id",
            "message_format",
            "document_type",
            "route",
        )
    )


def decode_message_bodies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    message_format: str = MESSAGE_FORMAT,
) -> DataFrame:
    """Decode each pending message's body to XML. On failure, report the failing layer and quarantine the body."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    with scratch_scope(), warehouse.transaction("decode_message_bodies") as transaction:
        routed = WorkQueue(warehouse).route_pending(message_format)
        events = materialize(
            routed.filter(inbox.HAS_BODY).selectExpr("event_id", *MESSAGE_KEY)
        )
        decoded = materialize(
            decode_bodies(
                get_requested_bodies(read_candidate_bodies(warehouse, events), events)
            ).selectExpr(
                *MESSAGE_KEY,
                "state",
                "document_xml",
                "IF(state = 'OK', NULL, payload) AS payload",
            )
        )
        quarantined = payloads.build_quarantine_rows(
            decoded.filter("state != 'OK'"), "bodies", "message_id", "state"
        )
        transaction.replace(
            "decoded_documents",
            lookup(events, decoded, MESSAGE_KEY).fillna({"state": "MISSING"}),
        )
        transaction.replace("body_quarantine", quarantined)
    return warehouse.read("decoded_documents")


def order_response_headers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one header row per order response, with values as they appear in the document."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.save(
        "response_headers", documents.order_response_headers(warehouse.read("bodies"))
    )


def order_response_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one typed row per order response line."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.save(
        "response_lines", documents.order_response_lines(warehouse.read("bodies"))
    )


def despatch_advice_headers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one header row per despatch advice, with its date parsed."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.save(
        "advice_headers", documents.parse_despatch_headers(warehouse.read("bodies"))
    )


def status_report_items(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every status report item with the sent document it refers to, if known."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    items = documents.status_report_items(warehouse.read("bodies"))
    return matching.match_status_reports(items, warehouse.read("registry"))


def match_documents_to_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each order response and despatch advice to its order, giving a reason for each unmatched document."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    headers = documents.parse_responses_and_advices(
        warehouse.read("bodies"), *documents.ORIGIN_FIELDS
    )
    return matching.explain_matches(headers, warehouse.read("registry")).drop(
        *documents.ORIGIN_FIELDS
    )
