-- uses: election, geographical_unit, district_hierarchy, election_precinct, party, candidate
SELECT 'vote_record' AS table_name, count(*) AS n_rows, coalesce(sum(vote_count), 0)::BIGINT AS total_votes
FROM vote_record
UNION ALL SELECT 'election', count(*), NULL FROM election
UNION ALL SELECT 'geographical_unit', count(*), NULL FROM geographical_unit
UNION ALL SELECT 'district_hierarchy', count(*), NULL FROM district_hierarchy
UNION ALL SELECT 'election_precinct', count(*), NULL FROM election_precinct
UNION ALL SELECT 'nominating_organization', count(*), NULL FROM nominating_organization
UNION ALL SELECT 'party', count(*), NULL FROM party
UNION ALL SELECT 'affiliation', count(*), NULL FROM affiliation
UNION ALL SELECT 'candidate_run', count(*), NULL FROM candidate_run
UNION ALL SELECT 'candidate', count(*), NULL FROM candidate
