-- uses: located_votes
WITH endings AS (
    SELECT eid, region_name, count(*) AS n_records, list(vote_count % 10) AS digits
    FROM located_votes
    WHERE vote_count >= 100
    GROUP BY ALL
), counted AS (
    SELECT eid, region_name, n_records, [len(list_filter(digits, lambda x: x = d)) FOR d IN range(10)] AS digit_counts
    FROM endings
)
SELECT *, list_sum([(n - n_records / 10) ^ 2 / (n_records / 10) FOR n IN digit_counts]) AS chi_square FROM counted
