-- uses: summary_measures, vote_record
WITH unusable AS (
    SELECT *, count(*) OVER (PARTITION BY meta_id) AS n_rejected
    FROM labelled_cells
    WHERE kind = 'vote' AND (amount IS NULL OR nominated_by || party_list || list_name IS NOT NULL)
), remainders AS (
    SELECT meta_id, amount - (SELECT coalesce(sum(vote_count), 0) FROM vote_record WHERE precinct_pid = meta_id) AS rest
    FROM summary_measures
    WHERE measure = 'Valid ballots'
)
SELECT meta_id, table_no, row_no, variable, value,
    list_reduce(
        org_rules, lambda t, r: [replace(t[1], r[1], r[2])], [upper(concat(nominated_by, party_list, list_name))]
    )[1] AS org_nid,
    CASE
        WHEN n_rejected > 1 THEN 'several_rejected'
        WHEN rest IS NULL THEN 'no_total'
        WHEN rest < 0 OR rest <> floor(rest) OR rest >= 1e18 THEN 'inconsistent'
        ELSE 'recovered'
    END AS outcome,
    if(outcome = 'recovered', rest, NULL)::BIGINT AS vote_count
FROM unusable LEFT JOIN remainders USING (meta_id), rule_lists
WHERE nominated_by || party_list || list_name IS NULL
