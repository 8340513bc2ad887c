SELECT inst_url AS meta_id, table_no, row_no, variable, value FROM result_cells
