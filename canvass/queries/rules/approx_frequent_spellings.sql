-- uses: promote_headers
SELECT value AS spelling, count(*) AS n_estimated, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM promote_headers
WHERE variable IN ('Nominated by', 'Party list', 'List name') AND value IS NOT NULL
GROUP BY value
QUALIFY n_estimated * 1000 >= n_total
