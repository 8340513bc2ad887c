-- uses: summary_measures
SELECT meta_id, max(amount) AS eligible_voters
FROM summary_measures JOIN vocabulary ON measure = term AND term_set = 'electorate'
GROUP BY meta_id
