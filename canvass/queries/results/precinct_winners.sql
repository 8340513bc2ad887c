-- uses: located_votes
WITH sums AS (
    SELECT precinct_pid, eid, org_nid, sum(vote_count)::BIGINT AS votes FROM located_votes GROUP BY ALL
)
SELECT precinct_pid, eid, org_nid AS winner_nid, votes AS winner_votes,
    lead(org_nid) OVER ranking AS runner_up_nid, votes - lead(votes) OVER ranking AS margin,
    (sum(votes) OVER (PARTITION BY precinct_pid))::BIGINT AS total_votes
FROM sums
WINDOW ranking AS (PARTITION BY precinct_pid ORDER BY votes DESC, org_nid)
QUALIFY row_number() OVER ranking = 1
