-- uses: results_rollup
WITH shares AS (
    SELECT eid, region_name, main_name, votes,
        votes / sum(votes) OVER (PARTITION BY eid, region_name, main_name) AS part
    FROM results_rollup
    WHERE area_level = 'place' AND votes > 0
)
SELECT eid, region_name, main_name, count(*) AS n_orgs, sum(votes)::BIGINT AS votes,
    1 / sum(part * part) AS effective_orgs
FROM shares
GROUP BY ALL
