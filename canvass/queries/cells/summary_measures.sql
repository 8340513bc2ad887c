-- uses: summary_cells
SELECT meta_id, measure, avg(amount) AS amount, count(*) AS n_cells
FROM summary_cells
WHERE is_counted
GROUP BY ALL
