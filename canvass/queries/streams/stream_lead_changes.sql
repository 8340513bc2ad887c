-- uses: revised_votes
WITH old_leaders AS (
    SELECT DISTINCT ON (precinct_pid) precinct_pid AS inst_url, org_nid AS old_leader
    FROM vote_record GROUP BY precinct_pid, org_nid ORDER BY precinct_pid, sum(vote_count) DESC, org_nid
), new_leaders AS (
    SELECT DISTINCT ON (precinct_pid) precinct_pid AS inst_url, org_nid AS new_leader
    FROM revised_votes GROUP BY precinct_pid, org_nid ORDER BY precinct_pid, sum(vote_count) DESC, org_nid
)
SELECT *
FROM old_leaders JOIN new_leaders USING (inst_url) JOIN newest_revisions USING (inst_url)
WHERE old_leader <> new_leader
