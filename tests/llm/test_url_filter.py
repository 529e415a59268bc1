"""Test token-indexed URL rule matching against a linear scan of all rules."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_like

from siloscope.llm.url_filter import (
    classify_urls,
    build_rule_index,
    compile_site_rules,
    compile_wildcard_rules,
)
from siloscope.session import create_small_dataframe
from tests.llm.corpora import to_multiset, lower_ascii, uses_python_udf, table

PAGES_SCHEMA = "page_id long, url string"
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de"),
    ("allow", "a.example.com", "/"),
    ("block", "é", None),
    ("block", "example.org", "/A+(b)\\E"),
    ("block", None, "/"),
    (None, "com", "/"),
]


def make_site_rules(spark, rows=SITE_RULES):
    return compile_site_rules(
        create_small_dataframe(spark, rows, "verdict string, host string, path string")
    )


def reference_url_verdict(page_id, url, rules=SITE_RULES):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + (path_prefix or "")), verdict, domain + (path_prefix or ""))
        for verdict, domain, path_prefix in rules
        if verdict
        and domain
        and f".{host}".endswith(f".{domain}")
        and path.startswith(path_prefix or "")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("session", ["spark", "large"])
def test_selects_longest_matching_rule_on_edge_cases(request, session):
    spark = request.getfixturevalue(session)
    hosts = [
        "net",
        "EXAMPLE.net",
        "x\n.example.net",
        "badexample.net",
        "example.net:80",
        "example.network",
        ".net",
    ]
    hosts += ["a.example.com", "example.com", "example.org", "x.é", "x.É", ""]
    paths = [
        "",
        "/",
        "/en",
        "/en/x",
        "/EN/",
        "/den",
        "/x/en/",
        "?q=/en/",
        "#/en/",
        "/A+(b)\\E/",
    ]
    paths += ["/x.net/", "/" + "y/" * 50_000]
    urls = [None, "", "example.net/en/", "a?b://x.net/://c"]
    urls += [f"https://{host}{path}" for host, path in product(hosts, paths)]
    pages = [
        *enumerate(urls),
        (20, urls[20]),
        (20, urls[7]),
        (None, urls[19]),
        (None, None),
    ]
    verdicts_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA), make_site_rules(spark)
    ).drop("priority")
    assert to_multiset(verdicts_df.collect()) == to_multiset(
        reference_url_verdict(*page) for page in pages
    )
    assert not uses_python_udf(verdicts_df)


def test_wildcards_and_separators(spark):
    patterns = [
        ("block", "^ads^"),
        ("block", "/img/*.GIF^"),
        ("block", "track"),
        ("block", None),
    ]
    rules = compile_wildcard_rules(
        create_small_dataframe(spark, patterns, "verdict string, pattern string")
    ).union(make_site_rules(spark))
    expected = {
        "http://ads.example": "^ads^",
        "http://x.example/ADS": "^ads^",
        "http://roads.example/adsl": None,
        "http://x.example/img/a/b.gif?x": "/img/*.GIF^",
        "http://x.example/img/a.gift": None,
        "http://soundtracks.example": "track",
        "http://ads.example.net/en/": "example.net/en/",
    }
    verdicts_df = classify_urls(
        table(spark, list(enumerate(expected)), PAGES_SCHEMA), rules
    )
    assert [row.rule for row in sorted(verdicts_df.collect())] == list(
        expected.values()
    )


def test_all_short_patterns_match_backtracking_reference(spark):
    patterns, subjects = (
        [
            "".join(chars)
            for length in range(5)
            for chars in product(alphabet, repeat=length)
        ]
        for alphabet in ("a/^*\\", "ab/")
    )

    def match_with_backtracking(pattern):
        regex = "".join(
            {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}.get(char, re.escape(char))
            for char in pattern
        )
        return [subject for subject in subjects if re.search(regex, subject)]

    patterns_df = create_small_dataframe(
        spark,
        [("block", pattern) for pattern in patterns],
        "verdict string, pattern string",
    )
    matches_col = F.filter(
        lit(subjects), lambda subject: regexp_like(subject, col("regex"))
    )
    actual = dict(
        compile_wildcard_rules(patterns_df).select("rule", matches_col).collect()
    )
    assert actual == {pattern: match_with_backtracking(pattern) for pattern in patterns}


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    rules = compile_wildcard_rules(
        create_small_dataframe(
            spark, [("block", "/ad/*/*/*/*.gif")], "verdict string, pattern string"
        )
    )
    url = "http://x.example" + "/ad" * 50_000
    verdicts_df = classify_urls(
        table(spark, [(1, url), (2, f"{url}.gif")], PAGES_SCHEMA), rules
    )
    assert [row.verdict for row in sorted(verdicts_df.collect())] == ["allow", "block"]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = create_small_dataframe(
        spark,
        [("net",)] * 3 + [("example",)] * 2 + [("en",)] + [("com",)] * 5,
        "token string",
    )
    token_by_rule = {
        row.rule: row.token
        for row in build_rule_index(
            make_site_rules(spark, SITE_RULES[:3] + SITE_RULES[4:5]), tokens
        ).collect()
    }
    assert token_by_rule == {
        "net/": "net",
        "example.net/en/": "en",
        "example.com/de": "example",
        "é": "",
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(table(spark, [], PAGES_SCHEMA), make_site_rules(spark)).collect()
        == []
    )
    (row,) = classify_urls(
        table(spark, [(1, "http://x.net/")], PAGES_SCHEMA),
        make_site_rules(spark, []),
        default="block",
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")
