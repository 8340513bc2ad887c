-- uses: precinct_elections
SELECT DISTINCT eid, is_individual, held_date AS start_date FROM precinct_elections
