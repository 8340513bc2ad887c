-- uses: vote_cells
SELECT vid AS vote_vid, candidate_cid FROM vote_cells WHERE candidate_cid IS NOT NULL
