-- uses: revision_cells, newest_revisions
SELECT * FROM revision_cells SEMI JOIN newest_revisions USING (revision_id)
UNION ALL
SELECT DISTINCT inst_url, table_no, row_no, variable, value, NULL
FROM result_cells ANTI JOIN newest_revisions USING (inst_url)
