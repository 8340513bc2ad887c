-- uses: labelled_cells, rule_lists
SELECT printf('vi-%010d', row_number() OVER (ORDER BY meta_id, table_no, row_no, variable, amount) - 1) AS vid,
    amount AS vote_count, meta_id AS precinct_pid, candidate AS candidate_cid,
    concat(nominated_by, party_list, list_name) AS raw_name,
    list_reduce(org_rules, lambda t, r: [replace(t[1], r[1], r[2])], [upper(raw_name)])[1] AS org_nid
FROM labelled_cells, rule_lists
WHERE kind = 'vote' AND amount IS NOT NULL AND (nominated_by IS NULL OR party_list IS NULL OR list_name IS NULL)
