"""DuckDB reference implementations of the corpus queries that can be fully expressed in SQL."""

import string

from tillhouse.llm.documents import WORD_PATTERN

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    lowered AS (
        SELECT doc_id, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM documents
    ),
    split AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM lowered),
    shingles AS (
        SELECT doc_id, unnest(list_distinct([
            array_to_string(words[start + 1 : start + 5], ' ') FOR start IN range(greatest(len(words) - 4, 1))
        ])) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT one.doc_id, other.doc_id AS linked FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ),
    reached (doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT linked, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

WORD_WINDOW_DEDUP = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest([array_to_string(words[start + 1 : start + 20], ' ') FOR start IN range(len(words) - 19)]) AS passage
        FROM split
    ),
    marked AS (
        SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
        FROM placed
    ),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM marked
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
