"""DuckDB queries over the ``documents`` table for the corpus results expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS MATERIALIZED (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, row, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM split)
), repeated AS (
    SELECT key, true AS goes FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT row) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id, row
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^ \x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n, len(words) AS total
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY n = 1 OR n + 4 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reach(a, b) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT doc_id, size AS n_shingles, (SELECT min(b) FROM reach WHERE a = doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""
