-- uses: election_precinct
SELECT pid AS meta_id, external_votes FROM election_precinct
