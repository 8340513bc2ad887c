-- uses: located_votes
WITH RECURSIVE runs AS (
    SELECT precinct_pid, election_year, held_date, candidate_cid, org_nid, sum(vote_count) AS votes
    FROM located_votes
    WHERE is_individual AND candidate_cid IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT runs.precinct_pid AS near, others.precinct_pid AS far
    FROM runs JOIN runs AS others USING (election_year, candidate_cid, org_nid)
    GROUP BY ALL
    HAVING count(*) > 1
), reach (precinct_pid, reached) AS (
    SELECT precinct_pid, precinct_pid FROM runs
    UNION
    SELECT precinct_pid, far FROM reach JOIN links ON near = reached
), members AS (
    SELECT *
    FROM runs JOIN (SELECT precinct_pid, min(reached) AS first_pid FROM reach GROUP BY ALL) USING (precinct_pid)
), seats AS (
    SELECT first_pid, election_year::INT AS election_year, count(DISTINCT precinct_pid) AS n_precincts,
        max(held_date) AS decided_on
    FROM members
    GROUP BY ALL
), sums AS (
    SELECT seats.*, candidate_cid AS winner_cid, org_nid AS winner_nid, sum(votes)::BIGINT AS winner_votes
    FROM members JOIN seats ON members.first_pid = seats.first_pid AND held_date = decided_on
    GROUP BY ALL
)
SELECT *, winner_votes - lead(winner_votes) OVER standings AS margin
FROM sums
WINDOW standings AS (PARTITION BY first_pid ORDER BY winner_votes DESC, winner_cid, winner_nid)
QUALIFY row_number() OVER standings = 1
