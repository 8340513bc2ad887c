-- uses: precinct_elections, precinct_summary_wide, precinct_tags
SELECT meta_id AS pid, main_name || '-' || loc_id AS name, loc AS geo_info, eligible_voters,
    meta_id IN (
        SELECT meta_id FROM precinct_tags JOIN vocabulary ON tag = term AND term_set = 'external'
    ) AS external_votes,
    'hun-main' || left(md5(main_name), 10) AS geo_parent_gid, eid AS election_eid
FROM precinct_elections LEFT JOIN precinct_summary_wide USING (meta_id)
