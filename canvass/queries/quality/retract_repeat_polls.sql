-- uses: check_constraints
-- No election key stays twice, and the load's own keys and references can break no constraints but these.
WITH remaining AS (
    FROM precinct_meta
    ANTI JOIN (FROM election QUALIFY start_date > min(start_date) OVER (PARTITION BY eid)) ON held_date = start_date
), lasting(table_name, column_name, rule) AS (
    SELECT 'geographical_unit', 'gid', 'duplicate_key'
    FROM geographical_unit JOIN remaining ON name = if(starts_with(gid, 'hun-region'), region_name, main_name)
    GROUP BY gid HAVING count(DISTINCT name) > 1
    UNION ALL
    SELECT 'election_precinct', 'name', 'null_value' FROM remaining WHERE loc_id IS NULL
    UNION ALL
    SELECT 'election_precinct', 'geo_info', 'null_value' FROM remaining WHERE loc IS NULL
    UNION ALL
    SELECT 'vote_record', 'precinct_pid', 'orphan' FROM vote_record ANTI JOIN precinct_meta ON precinct_pid = meta_id
)
SELECT table_name, column_name, rule, n_violations AS n_before, count(lasting.rule) AS n_after,
    n_violations - count(lasting.rule) AS n_healed
FROM check_constraints LEFT JOIN lasting USING (table_name, column_name, rule)
GROUP BY table_name, column_name, rule, n_violations
