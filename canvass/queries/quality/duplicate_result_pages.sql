WITH contents AS (
    SELECT inst_url, list_sort(list(DISTINCT (table_no, row_no, variable, value))) AS content
    FROM result_cells
    GROUP BY ALL
)
SELECT unnest(list(inst_url)) AS inst_url, min(inst_url) AS first_url, count(*) AS n_pages, len(content) AS n_cells
FROM contents
GROUP BY content
HAVING n_pages > 1
