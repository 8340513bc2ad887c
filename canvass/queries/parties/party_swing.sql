-- uses: located_votes, affiliation
WITH lists AS (
    SELECT * FROM located_votes WHERE NOT is_individual AND NOT is_second_round
), years AS (
    SELECT election_year, lag(election_year) OVER (ORDER BY election_year) AS previous_year
    FROM (SELECT DISTINCT election_year FROM lists)
), totals AS (
    SELECT election_year AS year, region_name, main_name, sum(vote_count) AS total
    FROM lists
    GROUP BY ALL
    HAVING total > 0
), parts AS (
    SELECT election_year AS year, region_name, main_name, party_pid,
        fsum(vote_count / len(string_split(org_nid, '-'))) AS part
    FROM lists JOIN affiliation USING (org_nid)
    GROUP BY ALL
), compared AS (
    SELECT * FROM years JOIN totals ON year IN (election_year, previous_year)
    QUALIFY count(*) OVER (PARTITION BY election_year, region_name, main_name) = 2
)
SELECT election_year, region_name, main_name, party_pid, previous_year,
    sum(if(year = previous_year, part / total, 0)) AS previous_share,
    sum(if(year = election_year, part / total, 0)) AS share,
    share - previous_share AS swing
FROM compared JOIN parts USING (year, region_name, main_name)
GROUP BY election_year, region_name, main_name, party_pid, previous_year
