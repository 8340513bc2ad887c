-- uses: summary_cells
SELECT variable AS raw_header, measure,
    measure IN (SELECT term FROM vocabulary WHERE term_set = 'electorate') AS is_electorate,
    count(*) AS n_cells, count(*) - count(amount) AS n_unreadable, count(DISTINCT meta_id) AS n_pages
FROM summary_cells
GROUP BY variable, measure
