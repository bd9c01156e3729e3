"""DuckDB reference SQL for this package's queries, where their results can be expressed in SQL."""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM vectors
),
products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight)::BIGINT AS score
    FROM components q JOIN components c USING (term)
    WHERE q.vec_id % 20 = 0
    GROUP BY ALL
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(p.score, 0) AS score
    FROM vectors q
    JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
    LEFT JOIN products p ON p.query_id = q.vec_id AND p.vec_id = c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
),
records AS (SELECT *, strlen(payload) >= 1000 AND page_id < last_id AS is_revisit FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN last_id END AS refers_to
FROM records
"""
