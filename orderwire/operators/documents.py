"""Parse order responses, despatch advices and status reports into DataFrames.

Callers specify the fields they need, and only those are extracted from the XML.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from orderwire.functions.codes import normalize_code, matches_code
from orderwire.functions.numbers import parse_decimal
from orderwire.functions.provider_payloads import parse_message_body
from orderwire.functions.times import parse_date, parse_local_timestamp
from orderwire.functions.xml_tree import Each, FirstElement
from orderwire.operators.scans import parse_and_deduplicate

# Field paths in the provider's XML formats.
MESSAGE_ROOT = "eDIMessage"
REPORT_ROOT = "statusReport"
KIND_ELEMENTS = {"ORDRSP": "orderResponse", "DESADV": "despatchAdvice"}
ENVELOPE_FIELDS = {
    "msg_id": "@id",
    "sender_gln": "interchangeHeader/sender",
    "recipient_gln": "interchangeHeader/recipient",
    "document_type": "interchangeHeader/documentType",
}
HEADER_FIELDS = {
    "number": "@number",
    "document_date": "@date",
    "status": "@status",
    "origin_number": "originOrder@number",
    "origin_date": "originOrder@date",
}
LINE_PATH = "lineItems/lineItem"
LINE_TEXT_FIELDS = {
    "line_status": "@status",
    "gtin": "gtin",
    "internal_buyer_code": "internalBuyerCode",
    "internal_supplier_code": "internalSupplierCode",
    "serial_number": "serialNumber",
    "order_line_number": "orderLineNumber",
    "type_of_unit": "typeOfUnit",
    "description": "description",
    "comment": "comment",
    "ordered_unit": "orderedQuantity@unitOfMeasure",
    "confirmed_unit": "confirmedQuantity@unitOfMeasure",
    "one_place_quantity": "onePlaceQuantity",
    "one_place_unit": "onePlaceQuantity@unitOfMeasure",
    "expire_date": "expireDate",
    "manufacturing_date": "manufactoringDate",
}
LINE_NUMERIC_FIELDS = {
    "ordered_quantity": "orderedQuantity",
    "confirmed_quantity": "confirmedQuantity",
    "net_price": "netPrice",
    "net_price_with_vat": "netPriceWithVAT",
    "net_amount": "netAmount",
    "excise_duty": "exciseDuty",
    "vat_rate": "vATRate",
    "vat_amount": "vATAmount",
    "amount": "amount",
}
LINE_FIELDS = LINE_TEXT_FIELDS | LINE_NUMERIC_FIELDS
ADVICE_LINE_FIELDS = {"gtin": "gtin", "despatched_quantity": "despatchedQuantity"}
REPORT_SCHEMA = Each(
    f"{REPORT_ROOT}/reportItem",
    {
        "sent_msg_id": "messageId",
        "items": Each(
            "statusItem", {"date_time": "dateTime", "description": "description"}
        ),
    },
)

ORIGIN_FIELDS = ("origin_number", "origin_date")
DOCUMENT_DAY = parse_date("document_date")


def build_document_schema(
    kind: str, fields: Sequence[str], line_fields: Sequence[str] = ()
) -> FirstElement:
    """Build the XML schema for a response or advice: its status, the header ``fields`` and any ``line_fields``."""
    schema: dict = {
        name: path
        for name, path in HEADER_FIELDS.items()
        if name in ("status", *fields)
    }
    if line_fields:
        paths = LINE_FIELDS if kind == "ORDRSP" else ADVICE_LINE_FIELDS
        schema["lines"] = Each(LINE_PATH, {name: paths[name] for name in line_fields})
    return FirstElement(f"{MESSAGE_ROOT}/{KIND_ELEMENTS[kind]}", schema)


def _build_envelope_schema(fields: Sequence[str]) -> dict:
    paths = {name: ENVELOPE_FIELDS[name] for name in fields if name in ENVELOPE_FIELDS}
    return {"envelope": FirstElement(MESSAGE_ROOT, paths)} if paths else {}


def _parse_bodies(
    bodies: DataFrame,
    elements: Iterable[str],
    schema: dict,
    *columns: str,
    digest: bool = False,
) -> DataFrame:
    """Return message_id, the top-level ``schema`` fields and ``columns`` per document that may contain ``elements``.

    Payloads that contain none of the element names are not parsed. Streaming input is not deduplicated, since
    keeping state for every message id would cost more than the duplicates do.
    """

    def parse(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "body",
                parse_message_body(
                    "payload", schema, keep_xml=digest, only_with=elements
                ),
            )
            .filter("body.doc IS NOT NULL")
            .selectExpr(
                "message_id",
                "body.doc.*",
                *columns,
                *["unhex(sha2(body.xml, 256)) AS digest"] * digest,
            )
        )

    return (
        parse(bodies)
        if bodies.isStreaming
        else parse_and_deduplicate(bodies, ["message_id"], parse)
    )


def _qualify_fields(fields: Sequence[str]) -> list[str]:
    return [
        f"envelope.{name}" if name in ENVELOPE_FIELDS else f"header.{name}"
        for name in fields
    ]


def parse_envelopes(bodies: DataFrame, *fields: str) -> DataFrame:
    """Return message_id, box_id and the envelope ``fields`` of every business message, regardless of document type."""
    return (
        _parse_bodies(bodies, [MESSAGE_ROOT], _build_envelope_schema(fields), "box_id")
        .filter("envelope IS NOT NULL")
        .selectExpr("message_id", "box_id", "envelope.*")
    )


def _parse_documents_of_kind(
    bodies: DataFrame, kind: str, fields: Sequence[str], line_fields: Sequence[str] = ()
) -> DataFrame:
    schema = _build_envelope_schema(fields) | {
        "header": build_document_schema(kind, fields, line_fields)
    }
    columns = _qualify_fields([*fields, "lines"] if line_fields else fields)
    return (
        _parse_bodies(bodies, [KIND_ELEMENTS[kind]], schema)
        .filter("header IS NOT NULL")
        .selectExpr("message_id", *columns)
    )


def responses(bodies: DataFrame, *fields: str, lines: Sequence[str] = ()) -> DataFrame:
    """Return one row per order response with its raw ``fields`` and, if requested, an array of its ``lines``."""
    return _parse_documents_of_kind(bodies, "ORDRSP", fields, lines)


def parse_responses_and_advices(
    bodies: DataFrame, *fields: str, digest: bool = False
) -> DataFrame:
    """Return one row per response or advice with its ``kind``, ``fields`` and optionally a ``digest`` of its XML."""
    schema = _build_envelope_schema(fields) | {
        kind: build_document_schema(kind, fields) for kind in KIND_ELEMENTS
    }
    return (
        _parse_bodies(bodies, KIND_ELEMENTS.values(), schema, digest=digest)
        .selectExpr(
            "*", "stack(2, 'ORDRSP', ORDRSP, 'DESADV', DESADV) AS (kind, header)"
        )
        .filter("header IS NOT NULL")
        .selectExpr(
            "message_id", "kind", *_qualify_fields(fields), *["digest"] * digest
        )
    )


def explode_lines(documents: DataFrame) -> DataFrame:
    """Explode ``lines`` into rows with a zero-based line_pos, a typed column per field and the raw ``line`` struct."""
    fields = documents.schema["lines"].dataType.elementType.names
    typed_columns = [
        (
            f"{parse_decimal(f'line.{name}')} AS {name}"
            if name in LINE_NUMERIC_FIELDS
            else f"line.{name}"
        )
        for name in fields
    ]
    return documents.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (line_pos, line)"
    ).selectExpr("*", *typed_columns)


def response_lines(
    bodies: DataFrame, *fields: str, header: Sequence[str] = ()
) -> DataFrame:
    """Return one row per response line with the line ``fields`` and the response's ``header`` fields."""
    return explode_lines(responses(bodies, *header, lines=fields))


def order_response_headers(bodies: DataFrame) -> DataFrame:
    """Return all nine header fields of every response."""
    return responses(bodies, *ENVELOPE_FIELDS, *HEADER_FIELDS)


def order_response_lines(bodies: DataFrame) -> DataFrame:
    """Return all 24 fields of every response line. A malformed number becomes null without affecting other fields."""
    return (
        response_lines(bodies, *LINE_FIELDS)
        .drop("line")
        .withColumnRenamed("line_status", "status")
    )


def parse_despatch_headers(bodies: DataFrame) -> DataFrame:
    """Return all nine header fields of every advice, with its date parsed into the ``despatched_at`` timestamp."""
    return _parse_documents_of_kind(
        bodies, "DESADV", [*ENVELOPE_FIELDS, *HEADER_FIELDS]
    ).selectExpr(
        "* EXCEPT (document_date)",
        f"{parse_local_timestamp('document_date')} AS despatched_at",
    )


def first_status_item_exprs(report: str) -> tuple[str, str]:
    """Return SQL for the sent message id and description of the first status item in a ``REPORT_SCHEMA`` value."""
    first_entry = f"get(filter({report}, entry -> size(entry.items) > 0), 0)"
    return f"{first_entry}.sent_msg_id", f"get({first_entry}.items, 0).description"


def status_report_items(bodies: DataFrame) -> DataFrame:
    """Return one row per status item with its position in the report. ``is_first`` flags the item a run applies."""
    first_nonempty_pos = (
        "array_position(transform(report, entry -> size(entry.items) > 0), true) - 1"
    )
    return (
        _parse_bodies(bodies, [REPORT_ROOT], {"report": REPORT_SCHEMA})
        .selectExpr("*", f"{first_nonempty_pos} AS first_filled")
        .selectExpr(
            "message_id", "first_filled", "posexplode(report) AS (report_pos, entry)"
        )
        .selectExpr(
            "* EXCEPT (entry)",
            "entry.sent_msg_id",
            "posexplode(entry.items) AS (item_pos, item)",
        )
        .selectExpr(
            "message_id",
            "report_pos",
            "item_pos",
            "sent_msg_id",
            "item.*",
            "report_pos = first_filled AND item_pos = 0 AS is_first",
        )
    )


def extract_price_quotes(bodies: DataFrame, *fields: str) -> DataFrame:
    """Extract supplier-confirmed prices from the priced Accepted or Changed lines of dated responses.

    Columns: sender_gln and gtin (normalized), quote_day, message_id, line_pos, net_price and the line ``fields``.
    """
    return (
        response_lines(
            bodies,
            "line_status",
            "gtin",
            "net_price",
            *fields,
            header=["sender_gln", "document_date"],
        )
        .filter(matches_code("line_status", "Accepted", "Changed"))
        .selectExpr(
            f"{normalize_code('sender_gln')} AS sender_gln",
            f"{normalize_code('gtin')} AS gtin",
            f"{DOCUMENT_DAY} AS quote_day",
            "message_id",
            "line_pos",
            "net_price",
            *fields,
        )
        .dropna(subset=["sender_gln", "gtin", "quote_day", "net_price"])
    )
