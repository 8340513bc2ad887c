-- uses: vote_cells, election_precinct
SELECT vid, coalesce(election_eid, 'unknown') AS eid, region_name, main_name, precinct_pid, org_nid,
    candidate_cid, vote_count, eligible_voters, external_votes
FROM vote_cells
LEFT JOIN precinct_meta ON precinct_pid = meta_id
LEFT JOIN election_precinct ON precinct_pid = pid
