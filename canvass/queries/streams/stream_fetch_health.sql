SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start,
    CASE
        WHEN contains(url, '/polls.jsp?') THEN 'start'
        WHEN contains(url, '/letter.jsp?') THEN 'letter'
        WHEN contains(url, '/stations.jsp?') THEN 'listing'
        WHEN contains(url, '/minutes.jsp?') OR contains(url, '/minutes2.jsp?') THEN 'result'
        ELSE 'other'
    END AS kind,
    count(*) AS n_fetches,
    count(*) FILTER (http_status IS DISTINCT FROM 200 OR html IS NULL) AS n_failed,
    coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM fetched_pages)
GROUP BY ALL
