"""DuckDB reference SQL for the predefined queries with exact results, used to compute expected output in tests.

These statements use brute force instead of the operators' algorithms, and favour clear correctness over speed.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from draftlens.llm.license_templates import TEMPLATES
from draftlens.llm.queries import URL_RULES


def _values(rows: Iterable[tuple[str, ...]]) -> str:
    return "VALUES " + ", ".join(
        "(" + ", ".join(f"$${value}$$" for value in row) + ")" for row in rows
    )


_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS ({_values(URL_RULES)}),
rests AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
),
parts AS (
    SELECT page_id,
           split_part(split_part(rest, '#', 1), '?', 1) AS located,
           translate(split_part(located, '/', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           substr(located, length(host) + 1) AS path
    FROM rests
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT one.doc_id, two.doc_id AS other, count(*) AS common
    FROM shingles one JOIN shingles two USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT pairs.doc_id, other
    FROM pairs JOIN sizes one USING (doc_id) JOIN sizes two ON two.doc_id = other
    WHERE 100 * common >= 80 * (one.n_shingles + two.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

LICENSE_FINDINGS_SQL = rf"""
WITH templates(license, category, text) AS ({_values(TEMPLATES)}),
worded AS (
    SELECT md5(text) AS digest, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT text FROM documents UNION SELECT text FROM templates)
),
placed AS (SELECT digest, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT digest, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY digest ORDER BY place)
),
wanted AS (
    SELECT license, category, digest AS template, shingle, count(shingle) OVER (PARTITION BY digest) AS whole
    FROM templates JOIN shingles ON digest = md5(text)
),
matches AS (
    SELECT digest, license, category, count(*) AS common, count(*) / whole AS containment
    FROM shingles JOIN wanted USING (shingle)
    GROUP BY digest, license, category, template, whole
    HAVING 100 * count(*) >= 80 * whole
)
SELECT doc_id,
       first(license ORDER BY containment DESC, common DESC, license) AS license,
       first(category ORDER BY containment DESC, common DESC, license) AS category,
       coalesce(max(containment), 0) AS containment,
       list_sort(list_distinct(list(license))) AS licenses
FROM documents LEFT JOIN matches ON digest = md5(text)
GROUP BY doc_id
"""
