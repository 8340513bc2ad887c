-- uses: located_votes
WITH sums AS (
    SELECT eid, region_name, main_name, candidate_cid, sum(vote_count)::BIGINT AS votes
    FROM located_votes
    WHERE candidate_cid IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (place ORDER BY votes DESC))::INT AS standing,
    if(sum(votes) OVER place > 0, votes / sum(votes) OVER place, NULL) AS share
FROM sums
WINDOW place AS (PARTITION BY eid, region_name, main_name)
QUALIFY standing <= 3
