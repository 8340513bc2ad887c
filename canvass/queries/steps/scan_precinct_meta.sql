-- uses: precinct_elections
SELECT * EXCLUDE (election_year) RENAME (held_date AS start_date) FROM precinct_elections
