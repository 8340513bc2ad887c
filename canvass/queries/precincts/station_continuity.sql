-- uses: precinct_elections
WITH years AS (
    SELECT election_year, lag(election_year) OVER (ORDER BY election_year) AS previous_year
    FROM (SELECT DISTINCT election_year FROM precinct_elections)
), stations AS (
    SELECT *, nullif(regexp_replace(lower(loc), '[^\p{L}\p{Nd}]', '', 'g'), '') AS address
    FROM precinct_elections JOIN years USING (election_year)
    WHERE NOT is_second_round
)
SELECT DISTINCT ON (s.meta_id) s.meta_id AS pid, p.meta_id AS previous_pid,
    CASE
        WHEN s.address = p.address AND s.loc_id = p.loc_id THEN 'both'
        WHEN s.address = p.address THEN 'address'
        WHEN s.loc_id = p.loc_id THEN 'number'
        ELSE 'none'
    END AS matched_on
FROM stations s LEFT JOIN stations p
    ON p.election_year = s.previous_year AND p.is_individual = s.is_individual
    AND p.region_name = s.region_name AND p.main_name = s.main_name
    AND (s.address = p.address OR s.loc_id = p.loc_id)
ORDER BY s.meta_id, list_position(['both', 'address', 'number'], matched_on), p.meta_id
