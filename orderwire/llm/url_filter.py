"""URL filtering with allowlists and blocklists of any size.

Each rule is compiled to a regular expression and indexed under one token that every matching URL must contain: the
least frequent one in the corpus. A join on a URL's tokens finds its candidate rules, and only those are evaluated.
Everything here is a DataFrame expression.

Rules are matched against a URL's *address*: its host, path and query. A token is a maximal run of ASCII letters and
digits, lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from orderwire.operators.keyed import (
    aggregate,
    first_per_key,
    lookup,
    enable_skew_join,
    semi_join,
)
from orderwire.sources.scratch import materialize

_HOST_PATH_QUERY = r"r'://([^/?#]*)([^?#]*)([^#]*)'"
_VALIDATED_VERDICT = "IF(verdict IN ('allow', 'block'), verdict, raise_error('A verdict must be allow or block')) AS verdict"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _escape_regex(expr: str) -> str:
    return rf"regexp_replace({expr}, r'\p{{Punct}}', r'\\$0')"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile (host, path, verdict) rules, which match a path prefix on the host and all its subdomains.

    Paths are case-sensitive. A null or empty path matches every path, and a rule without a host is skipped.
    """
    normalized = rules.filter("host != ''").selectExpr(
        f"concat({_ascii_lower('host')}, coalesce(path, '')) AS rule",
        _VALIDATED_VERDICT,
    )
    host_boundary = r"IF(contains(rule, '/'), '', r'(?![^/?])')"
    return normalized.selectExpr(
        "true AS is_site",
        "rule",
        "verdict",
        rf"concat(r'\A(?:[^/?]*\.)?', {_escape_regex('rule')}, {host_boundary}) AS regex",
        # Unlike a host, a path prefix may end in the middle of a token.
        f"regexp_extract_all({_ascii_lower('rule')} || IF(contains(rule, '/'), '', '/'), '[a-z0-9]+(?=[^a-z0-9])', 0)"
        " AS tokens",
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile (pattern, verdict) rules, which match anywhere in the address, ignoring ASCII case.

    ``*`` matches any text. ``^`` matches one character that is not an ASCII letter or digit, or either end of
    the address. A null or empty pattern is skipped.
    """
    normalized = rules.filter("pattern != ''").selectExpr(
        f"{_ascii_lower('pattern')} AS rule", _VALIDATED_VERDICT
    )
    return normalized.selectExpr(
        "false AS is_site",
        "rule",
        "verdict",
        rf"'(?is)' || replace(replace({_escape_regex('rule')}, r'\*', '.*'), r'\^', r'(?:[^a-z0-9]|\A|\z)') AS regex",
        "regexp_extract_all(rule, '(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])', 0) AS tokens",
    )


def index_rules(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Index each distinct compiled rule by its rarest ``token`` in ``frequencies`` (token, n); ties go to the longest.

    A rule without a complete token is indexed by the empty token, which every address has.
    """
    rule_tokens = lookup(_explode_tokens(rules), frequencies, ["token"])
    return first_per_key(
        rule_tokens,
        ["is_site", "rule", "verdict"],
        "coalesce(n, 0), -length(token), token",
    ).drop("n")


def _explode_tokens(rules: DataFrame) -> DataFrame:
    return rules.selectExpr(
        "* EXCEPT (tokens)", "explode(IF(size(tokens) = 0, array(''), tokens)) AS token"
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, *, block_by_default: bool = False
) -> DataFrame:
    """Evaluate ``pages`` (page_id, url) against a union of compiled site and pattern ``rules``.

    Returns (page_id, host, path, site_rule, pattern, verdict) with the longest matching rule of each kind, or null.
    A site rule overrides a pattern. Ties in length go to the blocking rule, then to the last in sort order.
    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.

    A URL that is null or has no ``://`` has an empty host and path. Long URLs are not truncated. Every row gets a
    result, including duplicates and null ids; each distinct address is matched once. Other columns are ignored.
    With no pages the result is empty, and with no rules every page gets the default verdict.
    """
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), {_HOST_PATH_QUERY}, {group})"
        for group in (1, 2, 3)
    )
    parsed_urls = (
        pages.selectExpr(
            "page_id",
            f"{_ascii_lower(host)} AS host",
            f"{path} AS path",
            f"{query} AS query",
        )
        .selectExpr("page_id", "host", "path", "host || path || query AS address")
        .selectExpr("*", "unhex(sha2(address, 256)) AS digest")
    )
    addresses = materialize(parsed_urls.select("digest", "address").distinct())
    # Key tokens by digest to avoid copying a long address once per token.
    tokens = addresses.selectExpr(
        "digest",
        f"explode(array_union(split({_ascii_lower('address')}, '[^a-z0-9]+'), array(''))) AS token",
    )
    rules = materialize(rules)
    matched_tokens = materialize(semi_join(tokens, _explode_tokens(rules), ["token"]))
    rule_index = index_rules(
        rules, aggregate(matched_tokens, ["token"], "count(*) AS n")
    )
    candidates = lookup(
        matched_tokens.join(enable_skew_join(rule_index), "token"),
        addresses,
        ["digest"],
        "inner",
    )
    best_rule_expr = "max(struct(length(rule), verdict, rule))"
    best_matches = aggregate(
        candidates.filter("regexp_like(address, regex)"),
        ["digest"],
        f"{best_rule_expr} FILTER (WHERE is_site) AS site",
        f"{best_rule_expr} FILTER (WHERE NOT is_site) AS pattern",
    )
    return lookup(parsed_urls, best_matches, ["digest"]).selectExpr(
        "page_id",
        "host",
        "path",
        "site.rule AS site_rule",
        "pattern.rule AS pattern",
        f"coalesce(site.verdict, pattern.verdict, '{'block' if block_by_default else 'allow'}') AS verdict",
    )
