-- uses: vote_cells, vote_cells_once_revised, election_precinct_once_revised
WITH signed AS (
    SELECT * EXCLUDE (vid), -1 AS n FROM vote_cells
    UNION ALL
    SELECT * EXCLUDE (vid), 1 FROM vote_cells_once_revised
), changed AS (
    SELECT precinct_pid FROM signed GROUP BY precinct_pid, vote_count, raw_name, candidate_cid HAVING sum(n) != 0
), records AS (
    SELECT * FROM vote_cells ANTI JOIN changed USING (precinct_pid)
    UNION ALL
    SELECT printf('vi-%010d', (SELECT count(*) FROM vote_cells) + row_number() OVER (ORDER BY vid) - 1), * EXCLUDE (vid)
    FROM vote_cells_once_revised SEMI JOIN changed USING (precinct_pid)
)
SELECT vid, vote_count, org_nid, precinct_pid, candidate_cid, eligible_voters, revision_id
FROM records
LEFT JOIN election_precinct_once_revised ON pid = precinct_pid
LEFT JOIN newest_revisions ON inst_url = precinct_pid
