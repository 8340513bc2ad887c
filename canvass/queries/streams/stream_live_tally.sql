-- uses: revised_votes, precinct_elections
SELECT coalesce(eid, 'unknown') AS eid, org_nid, sum(vote_count)::BIGINT AS votes,
    count(DISTINCT precinct_pid) AS n_precincts
FROM revised_votes LEFT JOIN precinct_elections ON precinct_pid = meta_id
GROUP BY ALL
