"""Extract text from XML documents by path.

``from_xml`` is unsuitable for supplier documents: it ignores the root name and the case of element names,
accepts trailing content after the root, keeps only the last fragment of a quantity split by a comment, and cannot
distinguish an empty quantity from a missing one. This module uses the standard library's C parser on Arrow batches
instead. It only extracts text; type casting and all business rules stay in Spark expressions.

An extraction *schema* maps each field name to one of these specs:

* ``"a/b"``: the text of the first ``b`` in the first ``a``; null if missing, ``''`` if empty, never trimmed
* ``"a/b@c"`` or ``"@c"``: an attribute
* ``FirstElement(path, shape)``: a struct read from that element using the nested schema ``shape``; null if missing
* ``Each(path, shape)``: an array of structs, one per element matching the path, in document order
* ``ROOT_NAME``: the name of the root element

Paths in the top-level schema start with the root element's name.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT_NAME = "name()"


class FirstElement(NamedTuple):
    """Spec for a struct read from the first element at ``path``."""

    path: str
    shape: dict


class Each(NamedTuple):
    """Spec for an array with one struct per element at ``path``."""

    path: str
    shape: dict


def _direct_text(element: ElementTree.Element) -> str:
    text = element.text or ""
    return (
        text + "".join(child.tail or "" for child in element) if len(element) else text
    )


def _build_path_reader(path: str, read: Callable) -> Callable:
    steps = path.split("/") if path else []

    def read_first(element):
        for step in steps:
            element = element.find(step)
            if element is None:
                return None
        return read(element)

    return read_first


def _build_spec_reader(spec) -> tuple[Callable, pa.DataType]:
    """Return a function that extracts ``spec`` from an element, along with its Arrow result type."""
    if isinstance(spec, dict):
        readers, types = zip(*map(_build_spec_reader, spec.values()))
        return lambda element: tuple([read(element) for read in readers]), pa.struct(
            list(zip(spec, types))
        )
    if isinstance(spec, FirstElement):
        read, struct_type = _build_spec_reader(spec.shape)
        return _build_path_reader(spec.path, read), struct_type
    if isinstance(spec, Each):
        path, (read, struct_type) = spec.path, _build_spec_reader(spec.shape)
        return lambda element: [read(item) for item in element.findall(path)], pa.list_(
            struct_type
        )
    if spec == ROOT_NAME:
        return lambda document: document[0].tag.rpartition("}")[2], pa.string()
    path, _, attribute = spec.partition("@")
    return (
        _build_path_reader(
            path,
            (lambda element: element.get(attribute)) if attribute else _direct_text,
        ),
        pa.string(),
    )


def build_xml_reader(
    schema: dict,
) -> tuple[Callable[[bytes], tuple | None], pa.DataType]:
    """Return an XML document reader for ``schema`` and its Arrow result type. Malformed documents yield None."""
    read, struct_type = _build_spec_reader(schema)

    def read_document(xml: bytes) -> tuple | None:
        document = ElementTree.Element("document")
        try:
            document.append(
                ElementTree.fromstring(xml, ElementTree.XMLParser(encoding="utf-8"))
            )
        except ElementTree.ParseError:
            return None
        return read(document)

    return read_document, struct_type
