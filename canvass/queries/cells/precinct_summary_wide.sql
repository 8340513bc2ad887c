-- uses: summary_measures
WITH electorates AS (
    SELECT DISTINCT ON (meta_id) meta_id, amount AS eligible_voters, measure AS electorate_measure
    FROM summary_measures
    WHERE measure IN (SELECT term FROM vocabulary WHERE term_set = 'electorate')
    ORDER BY meta_id, amount DESC, measure
)
SELECT meta_id, eligible_voters, electorate_measure,
    max(amount) FILTER (measure = 'Voters who appeared') AS appeared,
    max(amount) FILTER (measure = 'Ballots in box') AS in_box,
    max(amount) FILTER (measure = 'Invalid ballots') AS invalid_ballots,
    max(amount) FILTER (measure = 'Valid ballots') AS valid_ballots
FROM summary_measures LEFT JOIN electorates USING (meta_id)
GROUP BY ALL
