-- uses: candidate_run
SELECT DISTINCT candidate_cid AS cid FROM candidate_run
