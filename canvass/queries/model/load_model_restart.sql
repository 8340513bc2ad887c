-- uses: load_model
SELECT table_name, n_rows,
    if(table_name IN ('district_hierarchy', 'geographical_unit', 'election'), 1, 2) AS written_in_run
FROM load_model
