-- uses: located_votes
WITH tops AS (
    SELECT eid, list(org_nid ORDER BY votes DESC, org_nid)[:5] AS top_orgs
    FROM (SELECT eid, org_nid, sum(vote_count) AS votes FROM located_votes GROUP BY ALL)
    GROUP BY eid
)
SELECT precinct_pid, eid, top_orgs,
    (sum(vote_count) FILTER (org_nid = top_orgs[1]))::BIGINT AS votes_1,
    (sum(vote_count) FILTER (org_nid = top_orgs[2]))::BIGINT AS votes_2,
    (sum(vote_count) FILTER (org_nid = top_orgs[3]))::BIGINT AS votes_3,
    (sum(vote_count) FILTER (org_nid = top_orgs[4]))::BIGINT AS votes_4,
    (sum(vote_count) FILTER (org_nid = top_orgs[5]))::BIGINT AS votes_5,
    sum(if(list_contains(top_orgs, org_nid), 0, vote_count))::BIGINT AS votes_other
FROM located_votes JOIN tops USING (eid)
GROUP BY ALL
