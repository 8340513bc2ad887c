SELECT DISTINCT * FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL
