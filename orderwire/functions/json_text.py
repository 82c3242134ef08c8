"""Parse JSON of any size or nesting depth on Arrow batches.

Spark's built-in parsers silently return null for strings over 20 MB, long keys or numbers, and deep nesting.
They also handle duplicate keys inconsistently, ignore trailing text and reformat numbers. An external feed may
contain any of these, so payloads are parsed with the standard library's C decoder under one set of rules:
the entire text must be a single standard JSON object, and the first occurrence of a duplicate key is used.

Objects decode to tuples of (key, value) pairs, and numbers to the bytes of their source text.
"""

import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python objects use far more memory than the source text, so convert back to Arrow after about this many input bytes.
_BATCH_BYTES = 2**19
_WHITESPACE = " \t\r\n"
_VALUE_SEPARATORS = re.compile(f"[{_WHITESPACE},:]*")
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<open>[\[{])|(?P<close>[\]}])', re.DOTALL
)


class JsonReader:
    """A reusable JSON decoder that parses one document at a time."""

    def __init__(self):
        self._inner: list = []
        self._decoder = json.JSONDecoder(
            object_pairs_hook=tuple,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=self._next_inner,
        )

    def object(self, text: str | None) -> tuple | None:
        """Parse ``text`` as a single JSON object, returning None for any other input."""
        text = (text or "").strip(_WHITESPACE)
        try:
            value, end = self._value_at(text, 0)
        except ValueError:
            return None
        return value if end == len(text) and isinstance(value, tuple) else None

    def parts(self, container: str) -> Iterator[str]:
        """Yield the source text of each item in a valid array, or of each key and value in a valid object."""
        container = container.strip(_WHITESPACE)
        end = 1
        while (start := _VALUE_SEPARATORS.match(container, end).end()) < len(
            container
        ) - 1:
            _, end = self._value_at(container, start)
            yield container[start:end]

    def _value_at(self, text: str, start: int) -> tuple:
        try:
            return self._decoder.raw_decode(text, start)
        except RecursionError:
            return self._deep_value_at(text, start)

    def _deep_value_at(self, text: str, start: int) -> tuple:
        """Decode iteratively, innermost container first, using NaN as a placeholder for each nested container."""
        stack = [([], [])]
        for token in _STRING_OR_BRACKET.finditer(text, start):
            if token.lastgroup == "open":
                stack[-1][0].append(text[start : token.start()])
                stack.append(([], []))
                start = token.start()
            elif token.lastgroup == "close":
                fragments, children = stack.pop()
                self._inner = children[::-1]
                try:
                    value = self._decoder.decode(
                        " NaN ".join([*fragments, text[start : token.end()]])
                    )
                finally:
                    self._inner = []
                start = token.end()
                if len(stack) == 1:
                    return value, start
                stack[-1][1].append(value)
        raise ValueError("A bracket is never closed")

    def _next_inner(self, constant: str):
        if not self._inner:
            raise ValueError(f"{constant} is not standard JSON")
        return self._inner.pop()


def get_nested(value, *keys: str):
    """Return the value at the nested path ``keys``, or None if any key is missing."""
    for key in keys:
        for name, value in value if isinstance(value, tuple) else ():
            if name == key:
                break
        else:
            return None
    return value


def get_scalar(value, *keys: str) -> bytes | None:
    """Return the string or number at the nested path ``keys`` as UTF-8 bytes."""
    value = get_nested(value, *keys)
    if isinstance(value, str):
        return value.encode(errors="replace")
    return value if isinstance(value, bytes) else None


def _split_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into one or more batches of about ``_BATCH_BYTES``, keeping each value intact."""
    start, batch_bytes = 0, 0
    for index, length in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if batch_bytes >= _BATCH_BYTES:
            yield texts[start:index]
            start, batch_bytes = index, 0
        batch_bytes += length
    yield texts[start:]


def map_text_column(
    parse: Callable[[JsonReader, str], object],
    result_type: pa.DataType,
    text: Column | str,
) -> Column:
    """Apply ``parse`` to each value of ``text`` in an Arrow UDF, preserving nulls."""

    def parse_slice(texts: pa.Array) -> pa.Array:
        reader = JsonReader()
        encoded = texts.to_numpy(zero_copy_only=False)
        values = [
            None if raw is None else parse(reader, raw.decode(errors="replace"))
            for raw in encoded
        ]
        return pa.array(values, result_type)

    def read_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(parse_slice, _split_batches(texts.cast(pa.large_binary()))))
        )

    # Marked nondeterministic only to stop the optimizer from copying the UDF into filters, which would parse twice.
    return F.arrow_udf(read_batch, from_arrow_type(result_type)).asNondeterministic()(
        text
    )


def is_json_object(text: Column | str) -> Column:
    """Check whether all of ``text`` is a single standard JSON object."""
    return map_text_column(
        lambda reader, source: reader.object(source) is not None, pa.bool_(), text
    )


def extract_json_values(text: Column | str, **paths: str) -> Column:
    """Extract the values at the dotted ``paths`` into a struct of strings, parsing only once."""
    key_paths = [path.split(".") for path in paths.values()]

    def extract_values(reader: JsonReader, source: str) -> tuple:
        members = reader.object(source)
        return tuple([get_scalar(members, *path) for path in key_paths])

    return map_text_column(
        extract_values, pa.struct(dict.fromkeys(paths, pa.string())), text
    )


def looks_like_json_object(text: str) -> str:
    """Build a SQL predicate for whether ``text`` is enclosed in braces after trimming whitespace. Never null."""
    trimmed = f"btrim({text}, {_WHITESPACE!r})"
    return f"((startswith({trimmed}, '{{') AND endswith({trimmed}, '}}')) IS TRUE)"
