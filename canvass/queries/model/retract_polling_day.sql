-- uses: load_model
WITH later AS (
    SELECT * FROM precinct_elections WHERE held_date > (SELECT min(held_date) FROM precinct_meta)
), later_votes AS (
    SELECT * FROM vote_cells
    WHERE precinct_pid NOT IN (SELECT meta_id FROM precinct_meta EXCEPT SELECT meta_id FROM later)
), later_members AS (
    SELECT * FROM affiliation SEMI JOIN later_votes USING (org_nid)
), sizes(table_name, rows_after) AS (
    SELECT 'vote_record', count(*) FROM later_votes
    UNION ALL SELECT 'election', count(DISTINCT (eid, held_date)) FROM later
    UNION ALL SELECT 'geographical_unit', count(DISTINCT region_name) + count(DISTINCT main_name) FROM later
    UNION ALL SELECT 'district_hierarchy', count(DISTINCT (region_name, main_name)) FROM later
    UNION ALL SELECT 'election_precinct', count(*) FROM later
    UNION ALL SELECT 'nominating_organization', count(DISTINCT org_nid) FROM later_votes
    UNION ALL SELECT 'party', count(DISTINCT party_pid) FROM later_members
    UNION ALL SELECT 'affiliation', count(*) FROM later_members
    UNION ALL SELECT 'candidate_run', count(candidate_cid) FROM later_votes
    UNION ALL SELECT 'candidate', count(DISTINCT candidate_cid) FROM later_votes
)
SELECT table_name, n_rows AS rows_before, n_rows - rows_after AS rows_removed, rows_after,
    total_votes - (SELECT coalesce(sum(vote_count), 0)::BIGINT FROM later_votes) AS votes_removed
FROM sizes JOIN load_model USING (table_name)
