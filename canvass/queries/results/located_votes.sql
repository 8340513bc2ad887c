-- uses: vote_cells, precinct_elections
SELECT * FROM vote_cells JOIN precinct_elections ON precinct_pid = meta_id
