"""DuckDB reference SQL that defines the expected results of the exact corpus queries.

These queries enumerate every window and compare every pair, so they are only suitable for small
tables. IDs must be unique and non-null.
"""

from __future__ import annotations

REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(n_bytes - 99)) AS start,
           unnest([bytes[place + 1:place + 100] FOR place IN range(n_bytes - 99)]) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), marked AS (
    SELECT *, coalesce(start > 100 + lag(start) OVER own, true) AS opens
    FROM repeated WINDOW own AS (PARTITION BY doc_id ORDER BY start)
), spans AS (
    SELECT doc_id, min(start) AS start, max(start) + 100 AS stop
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY doc_id ORDER BY start) AS run FROM marked)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, sum(stop - start) AS n_removed, count(*) AS n_spans,
           list(start ORDER BY start) AS starts, list(stop ORDER BY start) AS stops
    FROM spans GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
       coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(array_to_string([
           hex(bytes[gap[1] + 1:gap[2]])
           FOR gap IN list_zip([0] || coalesce(stops, []), coalesce(starts, []) || [n_bytes])
       ], ''))) AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
"""

# Connected components: given symmetric edges in ``links(id, other)``, label each linked row with
# the smallest reachable ID.
_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
), components AS (
    SELECT id, min(other) AS component FROM reached GROUP BY id
)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), {_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([
        array_to_string(words[place + 1:place + 5], ' ')
        FOR place IN range(greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), common AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
), links AS (
    SELECT common.id, other
    FROM common JOIN sizes a ON a.id = common.id JOIN sizes b ON b.id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
), {_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id
FROM documents LEFT JOIN sizes ON sizes.id = doc_id LEFT JOIN components ON components.id = doc_id
"""
