"""Brute-force DuckDB reference SQL for the corpus queries, counting every window and comparing every pair.

Columns that depend on a model or a rule set are omitted from the expected results.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_windows_sql(relation: str, width: int | str) -> str:
    """Build SQL that explodes ``words`` into ``width``-word sliding windows (``phrase``) with a 1-based ``start``."""
    return f"""
    SELECT * EXCLUDE (phrases), unnest(phrases) AS phrase, generate_subscripts(phrases, 1) AS start FROM (
        SELECT * EXCLUDE (words), list_transform(
                   range(1, len(words) - {width} + 2), lambda i: words[i:i + {width} - 1]) AS phrases
        FROM {relation})"""


SITE_BOILERPLATE = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content FROM (
        SELECT doc_id, source, md5({_TEXT_SQL}) AS page, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents)
), boilerplate AS (
    SELECT source, content, true AS dropped
    FROM lines JOIN (SELECT source, count(DISTINCT {_TEXT_SQL}) AS pages FROM documents GROUP BY source) USING (source)
    WHERE content != '' GROUP BY source, content, pages
    HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / pages > 0.02
)
SELECT doc_id, source, remainder AS text, coalesce(n_dropped, 0) AS n_dropped_lines
FROM documents LEFT JOIN (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '') AS remainder,
           count(dropped) AS n_dropped
    FROM lines LEFT JOIN boilerplate USING (source, content) GROUP BY doc_id
) USING (doc_id)
"""

EXACT_BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
widened AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(found.start, found.start + found.width)) AS place
    FROM ({_word_windows_sql("widened", "width")}) AS found JOIN ({_word_windows_sql("items", "width")}) USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place, true AS gone
    FROM (FROM ({_word_windows_sql("docs", 35)}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM docs)
LEFT JOIN (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs) USING (doc_id)
LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words, least(len(words), 5) AS width
    FROM documents WHERE width > 0
), sets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("docs", "width")}))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other, a.size FROM sets AS a JOIN sets AS b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM links) USING (doc_id) GROUP BY doc_id
"""

QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, {_TEXT_SQL} AS text, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words,
           list_filter(string_split({_TEXT_SQL}, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN_SQL})) AS lines
    FROM documents
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place FROM (
            FROM ({_word_windows_sql("(SELECT doc_id, words FROM docs)", 5)})
            QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""
