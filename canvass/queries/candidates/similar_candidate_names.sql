-- uses: candidate
WITH trigrams AS (
    SELECT DISTINCT cid, unnest([substr(lower(cid), n, 3) FOR n IN range(1, length(lower(cid)) - 1)]) AS trigram
    FROM candidate
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cid) AS size FROM trigrams
)
SELECT a.cid AS cid_a, b.cid AS cid_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (trigram)
WHERE a.cid < b.cid
GROUP BY a.cid, b.cid, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
