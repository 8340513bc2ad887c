-- uses: located_votes
SELECT held_date, region_name, main_name, loc_id, org_nid,
    (sum(vote_count) FILTER (is_individual))::BIGINT AS candidate_votes,
    (sum(vote_count) FILTER (NOT is_individual))::BIGINT AS list_votes,
    candidate_votes - list_votes AS gap
FROM located_votes
WHERE loc_id IS NOT NULL
GROUP BY held_date, region_name, main_name, loc_id, org_nid
HAVING count(DISTINCT is_individual) = 2
