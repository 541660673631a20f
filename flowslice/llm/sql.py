"""DuckDB reference SQL for the corpus queries that have an exact result.

The statements are written for clarity, not speed, and the tests check Spark's results against them.
They read views named after the input tables.
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_by
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[first : first + 4])::INTEGER + 1]
            FOR first IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id = stored_by, 'response', 'revisit') AS record_type,
       nullif(stored_by, page_id) AS refers_to
FROM payloads
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, size,
           unnest([words[first : first + size - 1] FOR first IN range(1, len(words) - size + 2)])
               AS run
    FROM items WHERE size > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM placed
),
runs AS (SELECT doc_id, start, words[:size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (run)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAREST_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
