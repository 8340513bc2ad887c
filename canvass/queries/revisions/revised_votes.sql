-- uses: vote_record, revision_votes, newest_revisions
SELECT precinct_pid, org_nid, vote_count FROM revision_votes SEMI JOIN newest_revisions USING (revision_id)
UNION ALL
SELECT precinct_pid, org_nid, vote_count FROM vote_record ANTI JOIN newest_revisions ON precinct_pid = inst_url
