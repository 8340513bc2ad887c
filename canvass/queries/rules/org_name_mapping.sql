-- uses: vote_cells
SELECT raw_name, org_nid, count(*) AS n_records, sum(vote_count)::BIGINT AS votes,
    org_nid <> upper(raw_name) AS rewritten, count(*) OVER (PARTITION BY org_nid) AS n_spellings
FROM vote_cells
GROUP BY raw_name, org_nid
