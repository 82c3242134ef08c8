"""Traverse JSON objects whose schema is not known in advance.

Spark's variant type sorts keys, rejects duplicates and reformats numbers, and SQL cannot recurse into a
value. Both traversals therefore run in Python, on Arrow batches.
"""

import json
import re
import sys
from collections import Counter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from orderwire.functions.json_text import JsonReader, map_text_column

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Name production of XML 1.0.
_NAME_START = ":A-Z_a-zÀ-ÖØ-öø-˿Ͱ-ͽͿ-῿‌-‍" "⁰-↏Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000effff"
_XML_NAME = re.compile(f"[{_NAME_START}][{_NAME_START}.0-9·̀-ͯ‿-⁀-]*")

_LEAF_COUNTS_TYPE = pa.list_(
    pa.struct([("path", pa.string()), ("kind", pa.string()), ("leaves", pa.int64())])
)
_JSON_TYPE_NAMES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    tuple: "object",
    list: "array",
}


def _members_to_xml(members: tuple) -> bytes | None:
    parts = []
    tags = set()
    stack = [("root", members)]
    while stack:
        tag, value = stack.pop()
        tags.add(tag)
        if value is Ellipsis:
            parts.append(f"</{tag}>")
        elif isinstance(value, tuple):
            parts.append(f"<{tag}>")
            stack += [(tag, Ellipsis), *reversed(value)]
        elif isinstance(value, list):
            stack += [(tag, item) for item in reversed(value)]
        elif isinstance(value, str):
            parts.append(f"<{tag}>{escape(value)}</{tag}>")
        elif value is not None:
            parts.append(
                f"<{tag}>{value.decode() if isinstance(value, bytes) else json.dumps(value)}</{tag}>"
            )
    return (
        "".join(parts).encode(errors="replace")
        if all(map(_XML_NAME.fullmatch, tags))
        else None
    )


def _count_leaves(members: tuple) -> list[tuple[bytes, str, int]]:
    leaves, stack = [], list(members)
    while stack:
        path, value = stack.pop()
        if value and isinstance(value, tuple):
            stack += [(f"{path}.{key}", member) for key, member in value]
        elif value and isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
        else:
            leaves.append(
                (path.encode(errors="replace"), _JSON_TYPE_NAMES[type(value)])
            )
    return [(*leaf, count) for leaf, count in Counter(leaves).items()]


def _map_json_objects(
    transform, result_type: pa.DataType, text: Column | str
) -> Column:
    def parse_and_transform(reader: JsonReader, source: str):
        members = reader.object(source)
        return None if members is None else transform(members)

    return map_text_column(parse_and_transform, result_type, text)


def object_as_xml(text: Column | str) -> Column:
    """Convert a JSON object to XML under ``<root>``; return null for non-objects or keys that are invalid XML names.

    Members become elements in source order, arrays become repeated elements, and nulls are omitted.
    """
    return _map_json_objects(_members_to_xml, pa.string(), text)


def count_json_leaves(text: Column | str) -> Column:
    """Count leaf values as (path, kind, leaves), with paths like ``Timings[].Stage``. Non-objects yield null."""
    return _map_json_objects(_count_leaves, _LEAF_COUNTS_TYPE, text)
