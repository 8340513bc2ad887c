-- uses: good_fetches
SELECT DISTINCT ON (url) url, fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    strlen(html) AS n_bytes, md5(html) AS html_md5
FROM good_fetches
WHERE contains(url, '/minutes.jsp?') OR contains(url, '/minutes2.jsp?')
ORDER BY url, fetched_at DESC, fetch_id DESC
