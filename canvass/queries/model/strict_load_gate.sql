-- uses: summary_measures, precinct_tags
WITH guards(guard, n_violations) AS (
    SELECT 'bad_count', count(*) FROM labelled_cells WHERE amount IS NULL
    UNION ALL
    SELECT 'three_labels', count(nominated_by || party_list || list_name) FROM labelled_cells
    UNION ALL
    SELECT 'missing_measure', count(*) FROM vocabulary
    WHERE term_set = 'electorate' AND term NOT IN (SELECT measure FROM summary_measures)
    UNION ALL
    SELECT 'missing_tag', count(*) FROM vocabulary
    WHERE term_set = 'external' AND term NOT IN (SELECT tag FROM precinct_tags)
)
SELECT *, n_violations = 0 AS passed FROM guards
