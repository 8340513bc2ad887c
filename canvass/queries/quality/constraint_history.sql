-- uses: check_constraints
-- Each violation is dated by the polling day that brings it. The load's own keys and references can break no others.
WITH units AS (
    SELECT gid, name, min(held_date) AS since
    FROM geographical_unit JOIN precinct_meta ON name = if(starts_with(gid, 'hun-region'), region_name, main_name)
    GROUP BY ALL
), dated(table_name, column_name, rule, since) AS (
    SELECT 'election', 'eid', 'duplicate_key', start_date FROM election
    QUALIFY row_number() OVER (PARTITION BY eid ORDER BY start_date) = 2
    UNION ALL
    SELECT 'geographical_unit', 'gid', 'duplicate_key', since FROM units
    QUALIFY row_number() OVER (PARTITION BY gid ORDER BY since) = 2
    UNION ALL
    SELECT 'election_precinct', 'name', 'null_value', held_date FROM precinct_meta WHERE loc_id IS NULL
    UNION ALL
    SELECT 'election_precinct', 'geo_info', 'null_value', held_date FROM precinct_meta WHERE loc IS NULL
    UNION ALL
    SELECT 'vote_record', 'precinct_pid', 'orphan', '-infinity'::TIMESTAMP
    FROM vote_record ANTI JOIN precinct_meta ON precinct_pid = meta_id
)
SELECT held_date, table_name, column_name, rule,
    count(*) FILTER (since <= held_date) AS n_violations, count(*) FILTER (since = held_date) AS n_new
FROM (FROM check_constraints, (SELECT DISTINCT held_date FROM precinct_meta))
LEFT JOIN dated USING (table_name, column_name, rule)
GROUP BY ALL
