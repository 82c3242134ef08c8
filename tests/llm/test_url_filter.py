"""Tests for URL filtering. All URLs are synthetic."""

import random

from pyspark.sql import functions as F

from orderwire.llm.queries import PATTERN_RULES, SITE_RULES
from orderwire.llm.url_filter import (
    compile_pattern_rules,
    compile_site_rules,
    index_rules,
    evaluate_urls,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import classify_url


def compile_rules(spark, site_rules, pattern_rules):
    return compile_site_rules(
        spark.createDataFrame(site_rules, "host string, path string, verdict string")
    ).union(
        compile_pattern_rules(
            spark.createDataFrame(pattern_rules, "pattern string, verdict string")
        )
    )


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string")
    return df.withColumns(
        dict.fromkeys(
            ["host", "path", "token", "rule", "verdict", "digest"], F.lit("x")
        )
    )


def test_verdicts_match_brute_force(spark):
    site_rules = [
        *SITE_RULES,
        ("example.net", "", "block"),
        ("com", "/fr/", "block"),
        ("é.example", "/a(*", "block"),
    ]
    pattern_rules = [
        *PATTERN_RULES,
        ("asin", "allow"),
        ("%2*=", "block"),
        ("\\q", "block"),
    ]
    rng = random.Random(0)
    host_labels = [
        "example",
        "EXAMPLE",
        "myexample",
        "org",
        "com",
        "net",
        "ads",
        "loads",
        "Casino",
        "é",
        "É",
        "org:80",
        "",
    ]
    path_parts = [
        "/",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/",
        "/fr/",
        "/de/",
        "/a(*",
        "?",
        "#",
        "2",
        ".org",
        "\n",
        "%2F=",
        "\\q",
    ]
    path_parts += ["/banner/", "-click", "/adult", "-education", "://"]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "https://example.org/" + "/".join(map(str, range(50_000))) + "/ads",
    ]
    for _ in range(3000):
        host = ".".join(rng.choices(host_labels, k=rng.randint(1, 3)))
        urls.append(
            f"https://{host}{''.join(rng.choices(path_parts, k=rng.randrange(4)))}"
        )
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[8])]
    rules_df = compile_rules(
        spark,
        [*site_rules, site_rules[0], (None, "/", "block")],
        [*pattern_rules, (None, "block"), ("", "block")],
    )
    expected = [
        (page_id, *classify_url(url, site_rules, pattern_rules))
        for page_id, url in rows
    ]
    assert_same_rows(evaluate_urls(create_pages_df(spark, rows), rules_df), expected)


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    rules_df = compile_rules(
        spark,
        [("example.org", "/en/1", "block")],
        [("^free^bets^", "block"), ("part*ial", "block")],
    )
    token_counts = {
        "example": 90,
        "org": 30,
        "en": 60,
        "1": 1,
        "free": 20,
        "bets": 2,
        "part": 1,
    }
    index_df = index_rules(
        rules_df,
        spark.createDataFrame(list(token_counts.items()), "token string, n long"),
    )
    assert dict(collect_rows(index_df, "rule", "token")) == {
        "example.org/en/1": "org",
        "^free^bets^": "bets",
        "part*ial": "",
    }


def test_handles_empty_pages_or_rules(spark):
    assert evaluate_urls(
        create_pages_df(spark, []), compile_rules(spark, SITE_RULES, [])
    ).isEmpty()
    pages_df = create_pages_df(spark, [(1, "https://example.org/")])
    result_df = evaluate_urls(
        pages_df, compile_rules(spark, [], []), block_by_default=True
    )
    assert collect_rows(result_df, "verdict") == [("block",)]
