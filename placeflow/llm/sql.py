"""Brute-force DuckDB reference queries for results that have an exact definition. Suitable only for small tables."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
components AS (SELECT id, min(other) AS least_id FROM reach GROUP BY id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_EXPR.format(text=_ASCII_LOWER_EXPR)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[at_word : at_word + 4], ' ')
        FOR at_word IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM split
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(least_id, doc_id) AS component_id, doc_id = component_id AS kept
FROM sets LEFT JOIN components ON id = doc_id
"""

SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
{_COMPONENTS_CTE}
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(least_id, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER copies, page_id) END AS refers_to
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to,
    true AS intact
FROM resolved
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_EXPR.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM starts)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
