"""SQL expressions for literals, code comparison, string templates and deterministic IDs."""

from collections.abc import Iterable
from string import Formatter


def quote(text: str | None) -> str:
    """Return ``text`` as a SQL string literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    # Escape "${" so the SQL parser does not treat it as a variable substitution.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_one_of(value: str, options: Iterable[str]) -> str:
    """Check whether ``value`` exactly matches one of the literal ``options``."""
    return f"({value} IN ({', '.join(map(quote, options))}))"


def normalize_code(code: str) -> str:
    """Lowercase a code and trim trailing spaces for comparison. Leading zeros and spaces are significant."""
    return f"lower(rtrim({code}))"


def folded(code: str) -> str:
    """Apply the same normalization as ``normalize_code`` to a Python string."""
    return code.rstrip(" ").lower()


def matches_code(code: str, *options: str) -> str:
    """Check whether ``code`` is in the literal ``options`` after normalizing both. A null code yields null."""
    return is_one_of(normalize_code(code), map(folded, options))


def explode_true_conditions(conditions: dict[str, str]) -> str:
    """Build a generator expression that emits one row with the name of each true condition."""
    names = ", ".join(
        f"IF({condition}, {quote(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({names})))"


def render_template(template: str, **values: str) -> str:
    """Fill the ``{name}`` placeholders in ``template`` with SQL expressions. Any null value makes the result null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [quote(literal), values[name]] if name else [quote(literal)]
    return f"concat({', '.join(parts)})"


def stable_id(namespace: str, *key_parts: str) -> str:
    """Derive a GUID-formatted ID from a natural key, so it is stable across task retries and reruns."""
    key = ", ".join(
        [quote(namespace), *(f"CAST({part} AS STRING)" for part in key_parts)]
    )
    digest = f"sha2(to_json(array({key})), 256)"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}}).+', '$1-$2-$3-$4-$5')"


def distinct_words(text: str) -> str:
    """Return the sorted, distinct, lowercase alphanumeric tokens in ``text``, or an empty array for null."""
    tokens = (
        rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{Nd}}]+', 0)"
    )
    return f"sort_array(array_distinct({tokens}))"


def gtin_validation_status(gtin: str) -> str:
    """Classify a GTIN as NOT_DIGITS, BAD_LENGTH, BAD_CHECK or VALID using the GS1 length and check-digit rules."""
    weighted_sum = f"""aggregate(
        sequence(1, length({gtin})), 0,
        (total, place) -> total + CAST(substring({gtin}, -place, 1) AS INT) * IF(place % 2 = 0, 3, 1))"""
    return rf"""CASE WHEN NOT {gtin} RLIKE r'^[0-9]+\z' THEN 'NOT_DIGITS'
                     WHEN length({gtin}) NOT IN (8, 12, 13, 14) THEN 'BAD_LENGTH'
                     WHEN {weighted_sum} % 10 != 0 THEN 'BAD_CHECK'
                     ELSE 'VALID' END"""
