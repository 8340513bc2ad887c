-- uses: located_votes
WITH sums AS (
    SELECT eid,
        if(region_name IS NULL, 'country', if(main_name IS NULL, 'region', 'place')) AS area_level,
        region_name, main_name, org_nid, sum(vote_count)::BIGINT AS votes, count(DISTINCT precinct_pid) AS n_precincts
    FROM located_votes
    GROUP BY eid, org_nid, ROLLUP (region_name, main_name)
)
SELECT *, if(sum(votes) OVER area > 0, votes / sum(votes) OVER area, NULL) AS share
FROM sums
WINDOW area AS (PARTITION BY eid, region_name, main_name)
