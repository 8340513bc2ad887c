FROM (VALUES
    ('election', 'eid', true, NULL),
    ('election', 'is_individual', false, NULL),
    ('election', 'start_date', false, NULL),
    ('geographical_unit', 'gid', true, NULL),
    ('district_hierarchy', 'parent_gid', false, 'geographical_unit'),
    ('district_hierarchy', 'child_gid', false, 'geographical_unit'),
    ('election_precinct', 'pid', true, NULL),
    ('election_precinct', 'name', false, NULL),
    ('election_precinct', 'geo_info', false, NULL),
    ('election_precinct', 'external_votes', false, NULL),
    ('election_precinct', 'geo_parent_gid', false, 'geographical_unit'),
    ('election_precinct', 'election_eid', false, 'election'),
    ('vote_record', 'vid', true, NULL),
    ('vote_record', 'vote_count', false, NULL),
    ('vote_record', 'org_nid', false, 'nominating_organization'),
    ('vote_record', 'precinct_pid', false, 'election_precinct'),
    ('nominating_organization', 'nid', true, NULL),
    ('party', 'pid', true, NULL),
    ('affiliation', 'party_pid', false, 'party'),
    ('affiliation', 'org_nid', false, 'nominating_organization'),
    ('candidate_run', 'vote_vid', false, 'vote_record'),
    ('candidate_run', 'candidate_cid', false, 'candidate'),
    ('candidate', 'cid', true, NULL)
) AS required(table_name, column_name, is_key, target)
