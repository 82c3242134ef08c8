"""Select the orders to send to suppliers and build XML messages for orders, receipts and status reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwire.functions.codes import quote
from orderwire.operators.documents import MESSAGE_ROOT, REPORT_ROOT
from orderwire.operators.keyed import aggregate, lookup, aggregate_as_scalar
from orderwire.operators.matching import IS_ORDER_ROW, attach_units, lines_of
from orderwire.operators.running import add_running_aggregates
from orderwire.vocabulary import ORDER_DOC_TYPE, RECEIPT_DOC_TYPE

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _sanitize_text(value: str) -> str:
    return f"regexp_replace({value}, r'{_INVALID_XML_CHARS}', '')"


def _format_timestamp(local_time: str) -> str:
    return f"replace(CAST({local_time} AS STRING), ' ', 'T')"


def _format_date(local_time: str) -> str:
    return f"CAST(CAST({local_time} AS DATE) AS STRING)"


def _number(value: str) -> str:
    return f"CAST(try_cast({value} AS DECIMAL(18,6)) AS STRING)"


def _build_element(**content: str) -> str:
    """Build a struct expression for ``to_xml``: ``_name`` is an attribute, ``_VALUE`` is the text, and nulls are omitted."""
    return f"named_struct({', '.join(f'{quote(name)}, {value}' for name, value in content.items())})"


def _to_xml_expr(root: str, **content: str) -> str:
    return f"to_xml({_build_element(**content)}, map('rowTag', {quote(root)}))"


def _build_business_message(document_type: str, **document: str) -> str:
    header = _build_element(
        sender=_sanitize_text("sender_gln"),
        recipient=_sanitize_text("partner_gln"),
        documentType=quote(document_type),
    )
    return _to_xml_expr(
        MESSAGE_ROOT, _id="msg_id", interchangeHeader=header, **document
    )


def _build_party_element(role: str) -> str:
    return _build_element(
        gln=_sanitize_text(f"{role}_gln"), name=_sanitize_text(f"{role}_name")
    )


_PARTY_ELEMENTS = {
    "seller": _build_party_element("partner"),
    "buyer": _build_party_element("sender"),
    "invoicee": _build_party_element("invoicee"),
}


def _build_quantity_element(value: str) -> str:
    return f"IF({_number(value)} IS NULL, NULL, {_build_element(_unitOfMeasure=_sanitize_text('unit_code'), _VALUE=_number(value))})"


# Quantities and prices are sent in order units, and are omitted if the unit has no conversion rate.
_LINE_ITEM_FIELDS = {
    "gtin": _sanitize_text("gtin"),
    "internalBuyerCode": _sanitize_text("product_id"),
    "orderLineNumber": "line_no",
    "description": _sanitize_text("item_name"),
    "orderedQuantity": _build_quantity_element("try_divide(volume, rate)"),
    "netPrice": _number("try_multiply(price, nullif(rate, 0))"),
}


def attach_stores(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the receiving store's ``store_name``, ``store_gln`` and ``store_box_id`` (the mailbox it orders from)."""
    store_lookup = stores.selectExpr(
        "store_id", "name AS store_name", "gln AS store_gln", "box_id AS store_box_id"
    )
    return orders.join(store_lookup, "store_id", "left")


def attach_senders(
    df: DataFrame,
    mailboxes: DataFrame,
    buyers: DataFrame,
    box_id_column: str,
    sender_gln: str | None = None,
) -> DataFrame:
    """Add ``sender_box_id`` and the sender's and invoicee's GLN and name for the mailbox in ``box_id_column``.

    A mailbox that is unknown or has no GLN falls back to the usable one with the lowest fallback rank, then id, if any.
    The invoicee defaults to the sender. ``sender_gln``, if given, overrides the GLN of every mailbox.
    """
    senders = mailboxes.filter("gln IS NOT NULL").join(buyers, "box_id", "left")
    senders = senders.selectExpr(
        "struct(fallback_rank, box_id, gln, name, invoicee_gln, invoicee_name) AS sender"
    )
    fallback_sender = aggregate_as_scalar(
        senders.filter("sender.fallback_rank IS NOT NULL"), "min(sender)"
    )
    return (
        df.join(senders, F.col(box_id_column) == F.col("sender.box_id"), "left")
        .withColumn("sender", F.coalesce("sender", fallback_sender))
        .selectExpr(
            "* EXCEPT (sender)",
            "sender.box_id AS sender_box_id",
            f"coalesce({quote(sender_gln)}, sender.gln) AS sender_gln",
            "sender.name AS sender_name",
            "coalesce(sender.invoicee_gln, sender_gln) AS invoicee_gln",
            "IF(sender.invoicee_gln IS NULL, sender.name, sender.invoicee_name) AS invoicee_name",
        )
    )


def summarize_send_history(registry: DataFrame) -> DataFrame:
    """Return each previously sent order's count of ``messages`` and whether any of them is still ``attached``."""
    order_references = registry.filter(IS_ORDER_ROW).selectExpr(
        "doc_id",
        "explode(array_distinct(array_compact(array(doc_id, doc_id_original)))) AS order_id",
    )
    return aggregate(
        order_references,
        ["order_id"],
        "count(*) AS messages",
        "bool_or(doc_id <=> order_id) AS attached",
    )


def get_orders_to_send(
    orders: DataFrame, registry: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """Return the orders that have no attached registry row, adding ``reason`` and ``earlier_messages``.

    Pass the ``outcomes`` of a run not yet reflected in ``registry`` to also include the orders changed by that run.
    """
    if outcomes is None:
        orders = orders.selectExpr("*", "false AS changed")
    else:
        changed_orders = outcomes.filter("outcome = 'CHANGED'").selectExpr(
            "order_id", "true AS changed"
        )
        orders = orders.join(changed_orders, "order_id", "left")
    reason_expr = "CASE WHEN changed THEN 'CHANGED_NOW' WHEN messages > 0 THEN 'DETACHED_BEFORE' ELSE 'NEVER_SENT' END"
    return (
        orders.join(summarize_send_history(registry), "order_id", "left")
        .filter("changed OR attached IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (changed, attached, messages)",
            f"{reason_expr} AS reason",
            "coalesce(messages, 0) AS earlier_messages",
        )
    )


def with_successors(orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Add ``replaced_by``: the lowest id of any other order whose previous_order_id references this one, or null."""
    successors = all_orders.filter("previous_order_id != order_id").selectExpr(
        "previous_order_id AS order_id", "order_id AS successor"
    )
    return lookup(
        orders,
        aggregate(successors, ["order_id"], "min(successor) AS replaced_by"),
        ["order_id"],
    )


def _split_into_parts(
    documents: DataFrame,
    lines: DataFrame,
    join_key: str,
    item_expr: str,
    lines_per_message: int | None,
) -> DataFrame:
    """Split ``documents`` into parts, adding part, parts and ``items`` (``item_expr`` for each line in the part).

    This bounds message, row and task size without dropping lines. If ``lines_per_message`` is None, there is one part.
    """
    if lines_per_message is not None and lines_per_message < 1:
        raise ValueError("lines_per_message must be at least 1, or None")

    def build_part_expr(offset_expr: str) -> str:
        return (
            f"CAST({offset_expr} DIV {lines_per_message:d} + 1 AS INT)"
            if lines_per_message
            else "1"
        )

    items = lines.selectExpr(
        join_key,
        "line_no IS NULL AS unnumbered",
        "line_no",
        "line_id",
        "line_pos",
        f"{item_expr} AS item",
    )
    numbered_items = add_running_aggregates(
        items,
        [join_key],
        ["unnumbered", "line_no", "line_pos", "line_id"],
        place=("sum", "1L"),
    ).selectExpr(
        join_key, "place", "item", f"{build_part_expr('coalesce(place, 0)')} AS part"
    )
    items_by_part = aggregate(
        numbered_items,
        [join_key, "part"],
        "sort_array(collect_list(struct(place, item))).item AS items",
    )
    part_counts = aggregate(items, [join_key], "count(*) AS n_lines").selectExpr(
        join_key, f"{build_part_expr('(n_lines - 1)')} AS parts"
    )
    return (
        documents.join(part_counts, join_key, "left")
        .fillna({"parts": 1})
        .selectExpr("*", "explode(sequence(1, parts)) AS part")
        .join(items_by_part, [join_key, "part"], "left")
    )


def build_order_messages(
    orders: DataFrame,
    order_lines: DataFrame,
    units: DataFrame,
    gtin_type_id: str,
    lines_per_message: int | None,
) -> DataFrame:
    """Build ORDERS messages from ``get_orders_to_send`` rows enriched with supplier, store and sender.

    Adds msg_id, part, line_count and xml. The id includes the order's prior message count, so a resent order gets new ids.
    """
    lines = attach_units(lines_of(orders, order_lines), units).selectExpr(
        "*",
        f"IF(identifier_type_id = {quote(gtin_type_id)}, identifier_code, NULL) AS gtin",
        "0 AS line_pos",
    )
    item_element = _build_element(
        **_LINE_ITEM_FIELDS,
        netAmount=_number("net_sum"),
        vATRate=f"IF(vat IS NULL, 'NOT_APPLICABLE', {_number('vat * 100')})",
        vATAmount=_number("vat_sum"),
    )
    order_element = _build_element(
        _number=_sanitize_text("name"),
        _date=_format_date("order_date"),
        **_PARTY_ELEMENTS,
        deliveryInfo=_build_element(
            _date=_format_date("due_date"), shipTo=_build_party_element("store")
        ),
        lineItems=_build_element(lineItem="items"),
    )
    return (
        _split_into_parts(orders, lines, "order_id", item_element, lines_per_message)
        .selectExpr("*", "concat_ws('-', order_id, earlier_messages, part) AS msg_id")
        .selectExpr(
            "* EXCEPT (items)",
            "sender_box_id AS from_box_id",
            "box_id AS to_box_id",
            "bigint(coalesce(array_size(items), 0)) AS line_count",
            f"{_build_business_message('ORDERS', order=order_element)} AS xml",
        )
    )


def register_orders(messages: DataFrame) -> DataFrame:
    """Build registry rows from ``build_order_messages`` output. Provider ids are unknown until it accepts the messages."""
    return messages.selectExpr(
        "msg_id",
        "order_id AS doc_id",
        f"{quote(ORDER_DOC_TYPE)} AS doc_type",
        "name AS doc_name",
        "order_date AS doc_date",
    )


def address_replies(
    replies: DataFrame, addressed_orders: DataFrame, default_box_id: str | None
) -> DataFrame:
    """Address each reply from the mailbox that received its event to the mailbox of the order's supplier."""
    orders = addressed_orders.withColumnRenamed("name", "order_name")
    return lookup(
        replies.withColumnRenamed("box_id", "from_box_id"), orders, ["order_id"]
    ).selectExpr(
        "* EXCEPT (box_id)", f"coalesce(box_id, {quote(default_box_id)}) AS to_box_id"
    )


def build_receipt_messages(
    receipts: DataFrame, receipt_lines: DataFrame, lines_per_message: int | None
) -> DataFrame:
    """Build a receiving advice (RECADV) with line items for each addressed goods receipt enriched with store and sender."""
    item_element = _build_element(
        _status="verdict",
        **_LINE_ITEM_FIELDS,
        despatchedQuantity=_build_quantity_element("despatched_quantity"),
    )
    advice_element = _build_element(
        _number=_sanitize_text("name"),
        _date=_format_timestamp("receipt_date"),
        _part="part",
        _parts="parts",
        originOrder=_build_element(
            _number=_sanitize_text("order_name"), _date=_format_timestamp("order_date")
        ),
        **_PARTY_ELEMENTS,
        deliveryInfo=_build_element(shipTo=_build_party_element("store")),
        lineItems=_build_element(lineItem="items"),
    )
    return (
        _split_into_parts(
            receipts, receipt_lines, "receipt_id", item_element, lines_per_message
        )
        .selectExpr(
            "*", "'RECADV' AS kind", "concat_ws('-', event_id, kind, part) AS msg_id"
        )
        .selectExpr(
            "* EXCEPT (items)",
            f"{_build_business_message('RECADV', receivingAdvice=advice_element)} AS xml",
        )
    )


def register_receipts(messages: DataFrame) -> DataFrame:
    """Build registry rows from ``build_receipt_messages`` output so status reports can be matched to their receipts."""
    return messages.selectExpr(
        "msg_id",
        "receipt_id AS doc_id",
        f"{quote(RECEIPT_DOC_TYPE)} AS doc_type",
        "name AS doc_name",
        "receipt_date AS doc_date",
    )


def build_status_report_messages(acknowledgements: DataFrame) -> DataFrame:
    """Build a status report (STSMSG) for each addressed acknowledgement, referencing the supplier's original message."""
    item_element = _build_element(
        messageId=_sanitize_text("message_id"),
        statusItem=_build_element(
            state="state", description="ack_text", error="detail"
        ),
    )
    return acknowledgements.selectExpr(
        "*",
        "'STSMSG' AS kind",
        "concat_ws('-', event_id, kind, 1) AS msg_id",
        f"{_to_xml_expr(REPORT_ROOT, reportItem=item_element)} AS xml",
    )
