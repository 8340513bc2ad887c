-- uses: revised_votes
WITH old_sums AS (
    SELECT precinct_pid, org_nid, sum(vote_count)::BIGINT AS votes_before FROM vote_record GROUP BY ALL
), new_sums AS (
    SELECT precinct_pid, org_nid, sum(vote_count)::BIGINT AS votes_after FROM revised_votes GROUP BY ALL
)
SELECT *, coalesce(votes_after, 0) - coalesce(votes_before, 0) AS vote_change,
    if(votes_before IS NULL, 'added', if(votes_after IS NULL, 'removed', 'changed')) AS change_kind
FROM old_sums FULL JOIN new_sums USING (precinct_pid, org_nid)
WHERE votes_before IS DISTINCT FROM votes_after
