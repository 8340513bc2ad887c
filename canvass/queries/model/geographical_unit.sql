SELECT 'hun-region' || left(md5(region_name), 10) AS gid, region_name AS name,
    if(contains(region_name, 'VELMORA'), 'settlement', 'county') AS level_info
FROM precinct_meta
UNION
SELECT 'hun-main' || left(md5(main_name), 10), main_name,
    if(contains(main_name, 'VELMORA'), 'district', 'settlement')
FROM precinct_meta
