-- uses: labelled_cells
SELECT meta_id, table_no, row_no, variable, value, nominated_by, party_list, list_name
FROM labelled_cells
WHERE nominated_by IS NOT NULL AND party_list IS NOT NULL AND list_name IS NOT NULL
