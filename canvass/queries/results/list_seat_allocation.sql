-- uses: located_votes
WITH sums AS (
    SELECT eid, region_name, org_nid, sum(vote_count) AS votes
    FROM located_votes
    WHERE NOT is_individual
    GROUP BY ALL
    HAVING votes > 0
), bids AS (
    -- 2520 is a multiple of every divisor, so the scaled quotients are whole numbers.
    SELECT *, row_number() OVER (
        PARTITION BY eid, region_name ORDER BY votes * 2520 // divisor DESC, votes DESC, org_nid
    ) AS seat
    FROM sums, generate_series(1, 10) AS divisors(divisor)
)
SELECT eid, region_name, org_nid, votes::BIGINT AS votes, (count(*) FILTER (seat <= 10))::INT AS seats
FROM bids
GROUP BY ALL
