SELECT 'hun-region' || left(md5(region_name), 10) AS parent_gid, 'hun-main' || left(md5(main_name), 10) AS child_gid
FROM (SELECT DISTINCT region_name, main_name FROM precinct_meta)
