-- uses: constraint_violations, constraint_violations_once_revised
WITH sides AS (
    SELECT * EXCLUDE (n_rows), n_rows AS n_before, 0 AS n_after FROM constraint_violations
    UNION ALL
    SELECT * EXCLUDE (n_rows), 0, n_rows FROM constraint_violations_once_revised
)
SELECT table_name, column_name, rule, value, sum(n_before)::BIGINT AS rows_before, sum(n_after)::BIGINT AS rows_after,
    CASE WHEN sum(n_before) = 0 THEN 'caused' WHEN sum(n_after) = 0 THEN 'healed' ELSE 'remains' END AS outcome
FROM sides
GROUP BY table_name, column_name, rule, value
