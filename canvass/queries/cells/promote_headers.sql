WITH renamed AS (
    SELECT inst_url AS meta_id, table_no, row_no, replace(variable, 'Serial', 'index') AS variable, value
    FROM (SELECT DISTINCT * FROM result_cells)
), headers AS (
    SELECT meta_id, table_no, variable, max(value) AS header
    FROM renamed
    WHERE length(variable) <= 3 AND row_no = 0
    GROUP BY ALL
)
SELECT meta_id, table_no, row_no, coalesce(header, renamed.variable) AS variable, value
FROM renamed LEFT JOIN headers USING (meta_id, table_no, variable)
WHERE NOT (length(renamed.variable) <= 3 AND row_no = 0) AND (value = header) IS NOT TRUE
