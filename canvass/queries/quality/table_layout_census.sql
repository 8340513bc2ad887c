-- uses: promote_headers, precinct_elections
WITH layouts AS (
    SELECT meta_id, table_no, string_agg(DISTINCT variable, ' | ' ORDER BY variable) AS headers
    FROM promote_headers
    GROUP BY ALL
)
SELECT coalesce(eid, 'unknown') AS eid, headers, count(*) AS n_tables, count(DISTINCT meta_id) AS n_pages,
    min(meta_id) AS example_url
FROM layouts LEFT JOIN precinct_elections USING (meta_id)
GROUP BY ALL
