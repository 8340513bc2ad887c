-- uses: located_votes, affiliation
WITH memberships AS (
    SELECT org_nid, party_pid, count(*) AS listed, sum(count(*)) OVER (PARTITION BY org_nid) AS n_members
    FROM affiliation
    GROUP BY org_nid, party_pid
)
SELECT eid, party_pid,
    sum(if(n_members = 1, vote_count, 0))::BIGINT AS votes_alone,
    sum(if(n_members > 1, vote_count, 0))::BIGINT AS votes_in_coalitions,
    fsum(vote_count * listed / n_members) AS votes_credited
FROM located_votes JOIN memberships USING (org_nid)
GROUP BY ALL
