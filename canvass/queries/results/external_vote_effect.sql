-- uses: vote_record, election_precinct
WITH sums AS (
    SELECT election_eid AS eid, org_nid,
        sum(if(external_votes, vote_count, 0))::BIGINT AS votes_external,
        sum(if(external_votes, 0, vote_count))::BIGINT AS votes_local
    FROM vote_record JOIN election_precinct ON precinct_pid = pid
    GROUP BY ALL
)
SELECT *,
    if(sum(votes_external) OVER e > 0, votes_external / sum(votes_external) OVER e, NULL) AS share_external,
    if(sum(votes_local) OVER e > 0, votes_local / sum(votes_local) OVER e, NULL) AS share_local
FROM sums
WINDOW e AS (PARTITION BY eid)
