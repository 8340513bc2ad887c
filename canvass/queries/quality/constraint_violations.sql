-- uses: election, geographical_unit, district_hierarchy, election_precinct, party, candidate, declared_columns
WITH texts AS (
    SELECT 'election' AS table_name, [COLUMNS(*)::VARCHAR] AS '\0' FROM election
    UNION ALL BY NAME SELECT 'geographical_unit' AS table_name, [gid] AS gid FROM geographical_unit
    UNION ALL BY NAME SELECT 'district_hierarchy' AS table_name, [COLUMNS(*)] AS '\0' FROM district_hierarchy
    UNION ALL BY NAME SELECT 'election_precinct' AS table_name,
        [COLUMNS(* EXCLUDE (eligible_voters))::VARCHAR] AS '\0' FROM election_precinct
    UNION ALL BY NAME SELECT 'vote_record' AS table_name, [COLUMNS(*)::VARCHAR] AS '\0' FROM vote_record
    UNION ALL BY NAME SELECT 'nominating_organization' AS table_name, [nid] AS nid FROM nominating_organization
    UNION ALL BY NAME SELECT 'party' AS table_name, [pid] AS pid FROM party
    UNION ALL BY NAME SELECT 'affiliation' AS table_name, [COLUMNS(*)] AS '\0' FROM affiliation
    UNION ALL BY NAME SELECT 'candidate_run' AS table_name, [COLUMNS(*)] AS '\0' FROM candidate_run
    UNION ALL BY NAME SELECT 'candidate' AS table_name, [cid] AS cid FROM candidate
), fields AS (
    SELECT table_name, column_name, boxed[1] AS value
    FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE boxed)
), counted AS (
    SELECT *, count(*) AS n_rows FROM fields JOIN declared_columns USING (table_name, column_name) GROUP BY ALL
)
SELECT table_name, column_name, 'null_value' AS rule, value, n_rows FROM counted WHERE value IS NULL
UNION ALL
SELECT table_name, column_name, 'duplicate_key', value, n_rows
FROM counted
WHERE is_key AND value IS NOT NULL AND n_rows > 1
UNION ALL
SELECT c.table_name, c.column_name, 'orphan', c.value, c.n_rows
FROM counted c ANTI JOIN counted keys ON keys.is_key AND keys.table_name = c.target AND keys.value = c.value
WHERE c.target IS NOT NULL AND c.value IS NOT NULL
