-- uses: affiliation, precinct_elections
WITH pairs AS (
    SELECT DISTINCT org_nid, a.party_pid AS party_a, b.party_pid AS party_b
    FROM affiliation a JOIN affiliation b USING (org_nid)
    WHERE '' < a.party_pid AND a.party_pid < b.party_pid
)
SELECT party_a, party_b, count(DISTINCT org_nid) AS n_coalitions, sum(vote_count)::BIGINT AS votes,
    count(DISTINCT eid) AS n_elections
FROM pairs JOIN vote_record USING (org_nid) LEFT JOIN precinct_elections ON precinct_pid = meta_id
GROUP BY ALL
