"""Reference implementations of the corpus reports in DuckDB SQL, for small tables with unique ids."""

from string import ascii_lowercase, ascii_uppercase

from siloscope.llm.queries import SITE_RULES, SPAM_PATTERNS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower_ascii_sql(text_expr: str) -> str:
    return f"translate(coalesce({text_expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _extract_words_sql(text_expr: str, pattern: str = _WORD_PATTERN) -> str:
    return f"regexp_extract_all({_lower_ascii_sql(text_expr)}, '{pattern}')"


def _shingles_sql(width: int | str) -> str:
    """Build SQL for the ``width``-word shingles of ``words``. A shorter, non-empty list yields a single shingle."""
    count_expr = f"greatest(len(words) - {width} + 1, least(len(words), 1))"
    return f"[array_to_string(words[n : n + {width} - 1], ' ') FOR n IN generate_series(1, {count_expr})]"


def _similar_pairs_sql(percent: int) -> str:
    """Build SQL for the pairs in ``sets`` (id, members) with a Jaccard similarity of at least ``percent`` / 100."""
    return f"""
    WITH entries AS (SELECT id, len(members) AS size, unnest(members) AS member FROM sets)
    SELECT a.id AS earlier, b.id AS later
    FROM entries a JOIN entries b ON a.member = b.member AND a.id < b.id
        AND 100 * a.size >= {percent} * b.size AND 100 * b.size >= {percent} * a.size
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= {percent} * (a.size + b.size - count(*))"""


REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, start, md5_number(bytes[start : start + 399]) AS digest
    FROM (SELECT *, unnest(generate_series(1, n_bytes - 399)) AS start FROM texts)
),
cuts AS (
    (SELECT doc_id, start, false AS is_end FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1)
    UNION ALL SELECT doc_id, n_bytes + 1, true FROM texts
),
gaps AS (SELECT *, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS resumes FROM cuts),
remains AS (
    SELECT doc_id, n_bytes, count(*) - 1 AS n_spans,
        unhex(string_agg(hex(bytes[coalesce(resumes, 1) : start - 1]), '' ORDER BY start)) AS kept
    FROM gaps JOIN texts USING (doc_id) WHERE is_end OR resumes IS NULL OR resumes < start GROUP BY doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remains
"""

LINE_DEDUPLICATED_DOCUMENTS = f"""
WITH parted AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM parted),
sets AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS id, list_distinct({_extract_words_sql("line")}) AS members FROM lines
),
judged AS (SELECT *, id IN (SELECT later FROM ({_similar_pairs_sql(80)})) AS removed FROM sets)
SELECT doc_id,
    if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')) AS text,
    count(line) AS n_lines, count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        replace(replace(coalesce(url, ''), chr(13), '%0D'), chr(10), '%0A') AS uri,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
),
digits AS (SELECT *, [('0b' || bits[n : n + 4])::INT FOR n IN range(1, 160, 5)] AS digits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([substr('{ascii_uppercase}234567', digit + 1, 1) FOR digit IN digits], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, trim(uri) AS target_uri,
    'GET /' || regexp_extract(uri, '://[^/?#]*/?([^#]*)', 1) || ' HTTP/1.1' AS request_line
FROM digits
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_extract_words_sql("text", _ALPHANUMERIC_WORD_PATTERN)} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_extract_words_sql("text", _ALPHANUMERIC_WORD_PATTERN)} AS words FROM benchmark),
wanted AS (SELECT item_id, least(len(words), 10) AS width, unnest({_shingles_sql(10)}) AS run FROM items),
runs AS (SELECT doc_id, width, {_shingles_sql("width")} AS runs FROM texts, (SELECT DISTINCT width FROM wanted)),
offered AS (SELECT doc_id, width, unnest(runs) AS run, generate_subscripts(runs, 1) AS start FROM runs),
hits AS (SELECT *, unnest(range(start, start + width)) AS word_no FROM offered JOIN wanted USING (width, run))
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

URL_VERDICTS = f"""
WITH sites (verdict, site, start) AS (VALUES {", ".join(map(str, SITE_RULES))}),
spam AS (SELECT unnest({list(SPAM_PATTERNS)}) AS pattern),
parts AS (SELECT page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
urls AS (SELECT page_id, {_lower_ascii_sql("part.host")} AS host, coalesce(part.path, '') AS path FROM parts),
by_site AS (
    SELECT page_id, site || start AS rule, verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC, verdict DESC) = 1
),
by_word AS (
    SELECT page_id, max(pattern) AS pattern
    FROM urls JOIN spam ON list_contains({_extract_words_sql("host || path", "[a-z0-9]+")}, trim(pattern, '^'))
    WHERE page_id NOT IN (SELECT page_id FROM by_site) GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_extract_words_sql("text")} AS words FROM documents),
sets AS MATERIALIZED (SELECT doc_id AS id, list_sort(list_distinct({_shingles_sql(3)})) AS members FROM texts),
links AS MATERIALIZED ({_similar_pairs_sql(90)}),
steps (id, other) AS (SELECT earlier, later FROM links UNION ALL SELECT later, earlier FROM links),
reached (id, origin) AS (SELECT id, id FROM sets UNION SELECT other, origin FROM reached JOIN steps USING (id))
SELECT id AS doc_id, len(members) AS n_shingles, component_id,
    if(len(members) = 0, id, min(id) OVER (PARTITION BY members)) AS class_id
FROM sets JOIN (SELECT id, min(origin) AS component_id FROM reached GROUP BY id) USING (id)
"""
