WITH places AS (
    SELECT region_name, main_name, 'hun-main' || left(md5(main_name), 10) AS gid, count(*) AS n_precincts
    FROM precinct_meta
    GROUP BY ALL
)
SELECT *, count(*) OVER same_key AS n_places,
    if(count(DISTINCT main_name) OVER same_key = 1, 'namesake', 'hash_collision') AS cause
FROM places
WINDOW same_key AS (PARTITION BY gid)
QUALIFY n_places > 1
