"""Message body decoding: JSON envelope, base64, UTF-8, XML."""

from pyspark.sql import DataFrame

from orderwire.functions.provider_payloads import parse_message_body
from orderwire.functions.xml_tree import ROOT_NAME
from orderwire.operators import scans
from orderwire.operators.inbox import HAS_BODY

BODY_KEY = ["box_id", "message_id"]
# A body is parsed as the document type that its event declares.
MESSAGE_KEY = [*BODY_KEY, "route"]


def get_requested_bodies(bodies: DataFrame, events: DataFrame) -> DataFrame:
    """Return the bodies referenced by routed ``events``, deduplicated to one row per message and route.

    Deduplication shares the single shuffle that the join needs, or runs after the join if the requests are small
    enough to broadcast.
    """
    requests = events.filter(HAS_BODY).selectExpr(*MESSAGE_KEY).distinct()
    if scans.fits_broadcast(requests):
        return bodies.join(requests, BODY_KEY).dropDuplicates(MESSAGE_KEY)
    return bodies.dropDuplicates(BODY_KEY).join(requests, BODY_KEY)


def parse_requested_bodies(
    bodies: DataFrame, events: DataFrame, parse: scans.Transform
) -> DataFrame:
    """Parse the rows of ``get_requested_bodies``. ``parse`` must be row-wise, preserve the key and not read ``route``.

    Base64 compresses far worse than the data it encodes. So if the table is large and at least half of it is
    requested, all bodies are parsed before the shuffle and only the results are shuffled.
    """
    if scans.is_large(bodies):
        requests = events.filter(HAS_BODY).selectExpr(*MESSAGE_KEY)
        if (
            2 * requests.selectExpr("approx_count_distinct(message_id)").first()[0]
            >= bodies.count()
        ):
            return (
                parse(bodies)
                .dropDuplicates(BODY_KEY)
                .join(requests.distinct(), BODY_KEY)
            )
    return parse(get_requested_bodies(bodies, events))


def decode_bodies(
    bodies: DataFrame, schema: dict | None = None, keep_xml: bool = True
) -> DataFrame:
    """Add ``state``, ``doc`` (the document parsed with ``schema``, by default its root name) and ``document_xml``.

    ``state`` is OK or the layer that failed: BAD_ENVELOPE, BAD_BASE64, BAD_TEXT or BAD_XML. The other two are null
    unless it is OK. The XML is unchanged apart from dropping a leading byte-order mark, and is null unless ``keep_xml``.
    """
    return bodies.withColumn(
        "_body",
        parse_message_body("payload", schema or {"root_name": ROOT_NAME}, keep_xml),
    ).selectExpr(
        "* EXCEPT (_body)",
        "_body.doc",
        "IF(_body IS NULL, 'BAD_ENVELOPE', coalesce(_body.fault, 'OK')) AS state",
        "_body.xml AS document_xml",
    )
