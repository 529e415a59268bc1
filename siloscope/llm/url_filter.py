"""Classify URLs against large rule lists using an inverted index instead of a cross join.

Each rule is indexed by whichever of its literal tokens is least frequent among the URLs. URLs are joined to the index
on their tokens, and regular expressions are evaluated only for these candidates. Only Spark built-ins are used.

A rules table has ``rule`` (its name), ``verdict``, ``priority``, ``regex`` and ``tokens``, the tokens that every
matching URL must contain. ``compile_site_rules`` and ``compile_wildcard_rules`` convert the two common list formats
to this schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    xxhash64,
)

from siloscope.llm.columns import lower_ascii, text_or_empty, extract_words
from siloscope.llm.steps import stored
from siloscope.operators.skew import adaptive_join, lookup_join

# Added to every URL. Rules with no literal token are indexed under it.
_MATCH_ALL_TOKEN = ""

_TOKEN_PATTERN = "[a-z0-9]+"
_WHOLE_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]++(?![*])"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_COLUMNS = ("priority", "verdict", "rule", "regex")


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (verdict, host, path) rows into rules that match a path prefix on the host and all its subdomains.

    The rule name is the host followed by the path, and longer names have higher priority. A null path is treated as
    empty, and rows with a null host are dropped.
    """
    host = lower_ascii(col("host"))
    path = text_or_empty("path")
    rule_name = concat(host, path)
    # The path is a prefix, so its last token may be incomplete.
    pattern = concat(host, lit("/"), lower_ascii(path), lit("*"))
    return sites.filter(host.isNotNull()).select(
        rule_name.alias("rule"),
        "verdict",
        length(rule_name).alias("priority"),
        concat(
            lit(r"^(?:[^/]*\.)?"),
            _escape_regex(host),
            lit("(?![^/])"),
            _escape_regex(path),
        ).alias("regex"),
        extract_words(pattern, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )


def compile_wildcard_rules(patterns: DataFrame, priority: int = -1) -> DataFrame:
    """Compile (verdict, pattern) rows into rules that match anywhere in the host and path, ignoring ASCII case.

    ``*`` matches any text. ``^`` matches a separator: the start, the end, or one character that is not an ASCII letter
    or digit. By default these rules have lower priority than any site rule. Rows with a null pattern are dropped.
    """
    pattern = lower_ascii(col("pattern"))
    with_separators = replace(
        _escape_regex(pattern), lit(r"\^"), lit(r"(?:\A|\z|[^a-z0-9])")
    )
    # Atomic groups commit each segment between wildcards to its first match, leaving the most room for later ones.
    # Backtracking would take O(n^k) time for a URL of length n and k segments.
    segments = replace(with_separators, lit(r"\*"), lit(")(?>.*?"))
    return patterns.filter(pattern.isNotNull()).select(
        col("pattern").alias("rule"),
        "verdict",
        lit(priority).alias("priority"),
        concat(lit(r"(?is)\A(?>.*?"), segments, lit(")")).alias("regex"),
        extract_words(concat(lit("*"), pattern, lit("*")), _WHOLE_TOKEN_PATTERN).alias(
            "tokens"
        ),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` for each row of ``pages`` (page_id, url).

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. The matching
    rule with the highest priority applies. Ties go to the verdict and then the name that sort last, so ``block``
    overrides ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A url that is null or has no ``://`` gets an empty host and path. IDs may be null or duplicated, and every row is
    returned. Rules with a null verdict and extra columns are ignored. Either input may be empty.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        xxhash64("page_id").alias("id_hash"),
    )
    join_keys = ["id_hash", "host", "path"]
    host_path = concat("host", "path")
    tokens = array_append(
        array_distinct(extract_words(lower_ascii(host_path), _TOKEN_PATTERN)),
        _MATCH_ALL_TOKEN,
    )
    url_tokens = parsed.select(*join_keys, explode(tokens).alias("token"))
    candidates = adaptive_join(
        url_tokens, stored(build_rule_index(rules, url_tokens)), "token", join_keys
    )
    best_rule = F.max(struct("priority", "verdict", "rule")).alias("winner")
    best_matches = (
        candidates.filter(regexp_like(host_path, col("regex")))
        .groupBy(*join_keys)
        .agg(best_rule)
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    classified = parsed.join(best_matches, join_keys, "left")
    return classified.select(
        "page_id", "host", "path", "winner.rule", "winner.priority", verdict
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in ``url_tokens``, preferring the longest token on ties."""
    exploded = rules.filter("verdict IS NOT NULL").select(
        *_RULE_COLUMNS, explode_outer("tokens").alias("token")
    )
    with_counts = lookup_join(
        exploded.fillna({"token": _MATCH_ALL_TOKEN}),
        url_tokens.groupBy("token").count(),
        "token",
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return with_counts.groupBy(*_RULE_COLUMNS).agg(
        F.min(sort_key)["token"].alias("token")
    )


def _escape_regex(literal: Column) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")
