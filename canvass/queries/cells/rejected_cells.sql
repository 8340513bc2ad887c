-- uses: labelled_cells
SELECT meta_id, table_no, row_no, variable, value,
    CASE
        WHEN nominated_by IS NOT NULL AND party_list IS NOT NULL AND list_name IS NOT NULL THEN 'three_labels'
        WHEN value IS NULL THEN 'null_value'
        WHEN amount IS NULL THEN 'not_a_count'
    END AS reason
FROM labelled_cells
WHERE reason IS NOT NULL
