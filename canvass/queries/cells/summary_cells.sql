-- uses: labelled_cells, rule_lists
SELECT meta_id, variable, scope, amount,
    list_reduce(header_rules, lambda t, r: [replace(t[1], r[1], r[2])], [variable])[1] AS measure,
    amount IS NOT NULL AND coalesce(scope, 'info') IN ('info', 'List') AS is_counted
FROM labelled_cells, rule_lists
WHERE kind = 'summary'
