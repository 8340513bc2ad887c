-- uses: vote_record
SELECT DISTINCT org_nid AS nid FROM vote_record
