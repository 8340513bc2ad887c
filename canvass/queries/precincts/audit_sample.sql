-- uses: precinct_elections
SELECT meta_id AS pid, eid, region_name,
    row_number() OVER (stratum ORDER BY md5('audit-1:' || meta_id), meta_id) AS draw_no,
    count(*) OVER stratum AS stratum_size
FROM precinct_elections
WINDOW stratum AS (PARTITION BY eid, region_name)
QUALIFY draw_no <= ceil(stratum_size / 50)
