-- uses: constraint_violations
WITH checks AS (
    SELECT table_name, column_name, 'null_value' AS rule FROM declared_columns
    UNION ALL SELECT table_name, column_name, 'duplicate_key' FROM declared_columns WHERE is_key
    UNION ALL SELECT table_name, column_name, 'orphan' FROM declared_columns WHERE target IS NOT NULL
)
SELECT checks.*, coalesce(sum(if(found.rule = 'duplicate_key', 1, n_rows)), 0)::BIGINT AS n_violations
FROM checks LEFT JOIN constraint_violations found USING (table_name, column_name, rule)
GROUP BY ALL
