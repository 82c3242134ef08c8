"""Single-pass parsers for the mailbox provider's two payload types: feed pages and message bodies."""

import binascii
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from orderwire.functions.json_text import (
    JsonReader,
    get_scalar,
    get_nested,
    map_text_column,
)
from orderwire.functions.xml_tree import build_xml_reader

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each inbox column to its source key in a feed entry.
ENTRY_FIELDS = {
    "event_id": "EventId",
    "box_id": "BoxId",
    "party_id": "PartyId",
    "event_datetime": "EventDateTime",
    "event_type": "EventType",
}
# JSON paths to the inbound or outbound message metadata in a feed entry.
METADATA_PATHS = {
    "message_id": "EventContent.InboxMessageMeta.MessageId",
    "circulation_id": "EventContent.InboxMessageMeta.DocumentCirculationId",
    "message_format": "EventContent.InboxMessageMeta.MessageFormat",
    "document_type": "EventContent.InboxMessageMeta.DocumentDetails.DocumentType",
    "sent_message_id": "EventContent.OutboxMessageMeta.MessageId",
    "sent_circulation_id": "EventContent.OutboxMessageMeta.DocumentCirculationId",
}
_METADATA_KEYS = [path.split(".") for path in METADATA_PATHS.values()]
_METADATA_TYPE = pa.struct(dict.fromkeys(METADATA_PATHS, pa.string()))
_ENTRY_TYPE = pa.struct(
    dict.fromkeys([*ENTRY_FIELDS, "event_raw"], pa.string()) | {"meta": _METADATA_TYPE}
)
_PAGE_TYPE = pa.struct({"last_event_id": pa.string(), "entries": pa.list_(_ENTRY_TYPE)})


def _parse_entry(entry, source: str) -> tuple:
    metadata = tuple([get_scalar(entry, *keys) for keys in _METADATA_KEYS])
    return *[get_scalar(entry, key) for key in ENTRY_FIELDS.values()], source, metadata


def _parse_page(reader: JsonReader, payload: str) -> tuple | None:
    if (page := reader.object(payload)) is None:
        return None
    last_event_id = get_scalar(page, "LastEventId")
    events = get_nested(page, "Events")
    if not isinstance(events, (list, tuple)):
        return last_event_id, [] if events is None else None
    raw_events = list(reader.parts(payload))[1::2][
        [key for key, _ in page].index("Events")
    ]
    entries = (
        zip(events, reader.parts(raw_events))
        if isinstance(events, list)
        else [(events, raw_events)]
    )
    return last_event_id, [_parse_entry(entry, source) for entry, source in entries]


def parse_feed_page(payload: Column | str) -> Column:
    """Parse a feed page into (last_event_id, entries), or null if it is not a valid JSON object.

    Each entry contains its ``ENTRY_FIELDS``, its verbatim JSON in ``event_raw``, and its ``METADATA_PATHS`` values in
    ``meta``. A single object instead of an events array yields one entry, and missing or null events yield an empty
    array. For any other value, ``entries`` is null.
    """
    return map_text_column(_parse_page, _PAGE_TYPE, payload)


def _decode_envelope(
    reader: JsonReader, payload: str
) -> tuple[str | None, bytes | None]:
    """Return (error code, None) if a decoding step fails, otherwise (None, content) with any leading BOM removed."""
    encoded = get_scalar(reader.object(payload), "Data", "MessageBody")
    if encoded is None:
        return "BAD_ENVELOPE", None
    encoded = encoded.replace(b"\r", b"").replace(b"\n", b"")
    try:
        content = binascii.a2b_base64(encoded, strict_mode=True)
    except binascii.Error:
        return "BAD_BASE64", None
    if len(encoded) != (len(content) + 2) // 3 * 4:
        return "BAD_BASE64", None
    try:
        content.decode()
    except UnicodeDecodeError:
        return "BAD_TEXT", None
    return None, content.removeprefix(BOM_UTF8)


def parse_message_body(
    payload: Column | str,
    schema: dict,
    keep_xml: bool,
    only_with: Iterable[str] = ("",),
) -> Column:
    """Decode a message body (JSON envelope, base64, UTF-8, then XML) into (fault, xml, doc), preserving nulls.

    On failure, ``fault`` is BAD_ENVELOPE, BAD_BASE64, BAD_TEXT or BAD_XML. On success, ``doc`` holds the fields
    extracted with ``schema``, and ``xml`` holds the source text if ``keep_xml`` is set. If the decoded text contains
    none of the names in ``only_with``, XML parsing is skipped and the result is null.
    """
    (read_xml, doc_type), filter_names = build_xml_reader(schema), [
        name.encode() for name in only_with
    ]

    def parse_body(reader: JsonReader, source: str) -> tuple | None:
        error_code, xml = _decode_envelope(reader, source)
        if error_code:
            return error_code, None, None
        if not any(name in xml for name in filter_names):
            return None
        doc = read_xml(xml)
        return (
            ("BAD_XML", None, None)
            if doc is None
            else (None, xml if keep_xml else None, doc)
        )

    return map_text_column(
        parse_body,
        pa.struct({"fault": pa.string(), "xml": pa.string(), "doc": doc_type}),
        payload,
    )
