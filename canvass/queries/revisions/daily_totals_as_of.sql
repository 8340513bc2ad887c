-- uses: vote_record, revision_votes, precinct_elections
WITH days AS (
    SELECT DISTINCT (received_at AT TIME ZONE 'UTC')::DATE AS as_of_date FROM page_revisions
), winners AS (
    SELECT DISTINCT ON (as_of_date, inst_url) as_of_date, inst_url AS precinct_pid, revision_id
    FROM days JOIN page_revisions ON (received_at AT TIME ZONE 'UTC')::DATE <= as_of_date
    ORDER BY as_of_date, inst_url, scraped_at DESC, revision_id DESC
), records AS (
    SELECT as_of_date, precinct_pid, vote_count FROM winners JOIN revision_votes USING (precinct_pid, revision_id)
    UNION ALL
    SELECT as_of_date, precinct_pid, vote_count
    FROM (FROM days, vote_record) ANTI JOIN winners USING (as_of_date, precinct_pid)
)
SELECT as_of_date, eid, coalesce(sum(vote_count), 0)::BIGINT AS votes, count(DISTINCT precinct_pid) AS n_precincts
FROM (FROM days, (SELECT DISTINCT eid FROM precinct_elections))
LEFT JOIN (FROM records JOIN precinct_elections ON precinct_pid = meta_id) USING (as_of_date, eid)
GROUP BY ALL
