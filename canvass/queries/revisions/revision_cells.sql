SELECT DISTINCT inst_url, cell.table_no, cell.row_no, cell.variable, cell.value, revision_id
FROM (SELECT inst_url, revision_id, unnest(cells) AS cell FROM page_revisions)
WHERE cell.table_no IS NOT NULL AND cell.row_no IS NOT NULL AND cell.variable IS NOT NULL
