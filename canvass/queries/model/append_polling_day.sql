-- uses: load_model
WITH earlier AS (
    SELECT * FROM precinct_elections WHERE held_date < (SELECT max(held_date) FROM precinct_meta)
), earlier_votes AS (
    SELECT * FROM vote_cells
    WHERE precinct_pid NOT IN (SELECT meta_id FROM precinct_meta EXCEPT SELECT meta_id FROM earlier)
), earlier_members AS (
    SELECT * FROM affiliation SEMI JOIN earlier_votes USING (org_nid)
), sizes(table_name, rows_before) AS (
    SELECT 'vote_record', count(*) FROM earlier_votes
    UNION ALL SELECT 'election', count(DISTINCT (eid, held_date)) FROM earlier
    UNION ALL SELECT 'geographical_unit', count(DISTINCT region_name) + count(DISTINCT main_name) FROM earlier
    UNION ALL SELECT 'district_hierarchy', count(DISTINCT (region_name, main_name)) FROM earlier
    UNION ALL SELECT 'election_precinct', count(*) FROM earlier
    UNION ALL SELECT 'nominating_organization', count(DISTINCT org_nid) FROM earlier_votes
    UNION ALL SELECT 'party', count(DISTINCT party_pid) FROM earlier_members
    UNION ALL SELECT 'affiliation', count(*) FROM earlier_members
    UNION ALL SELECT 'candidate_run', count(candidate_cid) FROM earlier_votes
    UNION ALL SELECT 'candidate', count(DISTINCT candidate_cid) FROM earlier_votes
)
SELECT table_name, rows_before, n_rows - rows_before AS rows_added, n_rows AS rows_after
FROM sizes JOIN load_model USING (table_name)
