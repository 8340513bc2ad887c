-- uses: vote_cells
SELECT vid, vote_count, org_nid, precinct_pid FROM vote_cells
