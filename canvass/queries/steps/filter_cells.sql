-- uses: scan_cells
WITH renamed AS (
    SELECT DISTINCT *, replace(variable, 'Serial', 'index') AS name FROM scan_cells
), headed AS (
    SELECT *, max(value) FILTER (row_no = 0 AND length(name) <= 3) OVER (PARTITION BY meta_id, table_no, name) AS header
    FROM renamed
)
SELECT meta_id, table_no, row_no, variable, value, CASE
    WHEN row_no = 0 AND length(name) <= 3 OR value = header THEN 'header'
    WHEN coalesce(header, name) IN ('Serial', 'index', 'Candidate', 'Nominated by', 'Party list', 'List name')
        THEN 'label'
END AS role
FROM headed
WHERE role IS NOT NULL
