-- uses: good_fetches
WITH changes AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM good_fetches
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id))::INT AS version_no
    FROM changes
), versions AS (
    SELECT url, version_no, md5(html) AS html_md5, count(*) AS n_fetches,
        min(fetched_at AT TIME ZONE 'UTC') AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY url ORDER BY version_no) AS valid_to FROM versions
