-- uses: election_precinct
SELECT * REPLACE (
    coalesce(name, '0') AS name, coalesce(geo_info, '0') AS geo_info, coalesce(eligible_voters, 0) AS eligible_voters
)
FROM election_precinct
