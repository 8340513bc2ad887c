-- uses: results_rollup, precinct_summary_wide
WITH leaders AS (
    SELECT DISTINCT ON (eid) eid, org_nid AS leader_nid
    FROM results_rollup
    WHERE area_level = 'country'
    ORDER BY eid, votes DESC, org_nid
), shares AS (
    SELECT meta_id, eid, leader_nid, sum(if(org_nid = leader_nid, vote_count, 0)) AS led, sum(vote_count) AS total
    FROM located_votes JOIN leaders USING (eid)
    GROUP BY ALL
), means AS (
    SELECT meta_id, measure, sum(amount) AS total, count(*) AS n FROM summary_cells WHERE is_counted GROUP BY ALL
), turnouts AS (
    SELECT w.meta_id, a.total * e.n AS came, e.total * a.n AS entitled
    FROM precinct_summary_wide w
    JOIN means a ON a.meta_id = w.meta_id AND a.measure = 'Voters who appeared'
    JOIN means e ON e.meta_id = w.meta_id AND e.measure = w.electorate_measure
)
SELECT eid, least(20 * came // entitled, 19)::INT AS turnout_bin, least(20 * led // total, 19)::INT AS share_bin,
    leader_nid, count(*) AS n_precincts
FROM shares JOIN turnouts USING (meta_id)
WHERE entitled > 0 AND came BETWEEN 0 AND entitled AND total > 0 AND led BETWEEN 0 AND total
GROUP BY ALL
