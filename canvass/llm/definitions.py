"""Reference implementations in DuckDB SQL for the corpus queries that SQL can express. Not designed to scale."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.weights, candidate.weights)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY payload) AS stored_by
    FROM pages
)
SELECT page_id,
    strlen(payload)::BIGINT AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex_digest, 1 + 10 * (n // 8), 10))::BIGINT >> (35 - 5 * (n % 8))) & 31),
        1
    )), '') AS payload_digest,
    if(page_id = stored_by, 'response', 'revisit') AS record_type,
    nullif(stored_by, page_id) AS refers_to
FROM payloads
"""

URL_VERDICTS = """
WITH rules (verdict, domain, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), uses AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n_terms
    FROM uses WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_all_terms FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n_terms * n_docs // n_all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM uses WHERE item_id IS NOT NULL) JOIN postings USING (term), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, quality, toxic, list_filter([
        if(len(words) < 50, 'A', NULL),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, coalesce(list_min(list_transform(failed, lambda letter: strpos(filter_order, letter))), 6) AS goes_at
    FROM failures, orders
    WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step::INT AS step,
        count(*) FILTER (goes_at > step) AS kept,
        count(*) FILTER (goes_at = step) AS removed,
        count(*) FILTER (goes_at < step AND list_contains(failed, filter_order[step])) AS redundant,
        count(*) FILTER (failed = [filter_order[step]]) AS unique_fails,
        count(*) FILTER (goes_at = step AND quality = 1) AS good_lost,
        count(*) FILTER (goes_at = step AND toxic = 1) AS toxic_lost
    FROM fates, range(1, 6) AS numbers (step)
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""
