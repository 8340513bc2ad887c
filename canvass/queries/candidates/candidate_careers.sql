-- uses: located_votes
WITH sums AS (
    SELECT candidate_cid, election_year, org_nid, sum(vote_count) AS votes
    FROM located_votes
    WHERE candidate_cid IS NOT NULL
    GROUP BY ALL
), years AS (
    SELECT candidate_cid, election_year, first(org_nid ORDER BY votes DESC, org_nid) AS org, sum(votes) AS total
    FROM sums
    GROUP BY candidate_cid, election_year
), moves AS (
    SELECT *, org <> lag(org) OVER (PARTITION BY candidate_cid ORDER BY election_year) AS switched FROM years
)
SELECT candidate_cid, min(election_year) AS first_year, max(election_year) AS last_year, count(*)::INT AS n_years,
    sum(total)::BIGINT AS votes, arg_max(org, election_year) AS last_org_nid,
    (count(*) FILTER (switched))::INT AS n_switches
FROM moves
GROUP BY candidate_cid
