"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""


def _lower_ascii_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(pattern: str) -> str:
    return (
        f"""regexp_extract_all({_lower_ascii_sql("coalesce(text, '')")}, '{pattern}')"""
    )


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _shingle_classes_sql(threshold_percent: int) -> str:
    return f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= {threshold_percent} * (a.n + b.n - shared.n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


NEAR_DUPLICATE_CLASSES = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_shingle_classes_sql(85)})"
)

SIMILAR_DOCUMENT_CLASSES = _shingle_classes_sql(90)

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts FROM pages),
places AS (SELECT page_id, {_lower_ascii_sql("parts.host")} AS host, parts.path AS path FROM parsed)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS size FROM benchmark),
sought AS (
    SELECT item, unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM phrases JOIN sought USING (phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
