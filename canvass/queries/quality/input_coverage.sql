-- uses: precinct_elections, good_fetches
WITH states AS (
    SELECT eid,
        CASE
            WHEN meta_id IN (SELECT inst_url FROM result_cells) THEN 'converted'
            WHEN meta_id IN (SELECT url FROM good_fetches) THEN 'fetched'
            WHEN meta_id IN (SELECT url FROM fetched_pages) THEN 'fetch_failed'
            ELSE 'missing'
        END AS state
    FROM precinct_elections
    UNION ALL
    SELECT 'unknown', 'no_metadata' FROM (SELECT inst_url FROM result_cells EXCEPT SELECT meta_id FROM precinct_meta)
)
SELECT eid, state, count(*) AS n_pages FROM states GROUP BY ALL
