-- uses: affiliation
WITH RECURSIVE spellings AS (
    SELECT party_pid, count(*) AS n_records
    FROM (SELECT DISTINCT * FROM affiliation) JOIN vote_record USING (org_nid)
    GROUP BY party_pid
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters
    FROM (SELECT unnest(string_split(party_pid, '')) AS letter FROM spellings)
), coded AS (
    -- DuckDB counts edits in bytes, so each of up to 127 different characters is given a single byte.
    SELECT party_pid, translate(party_pid, letters, array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')) AS code
    FROM spellings, alphabet
    WHERE length(party_pid) >= 10
), links AS (
    SELECT a.party_pid, b.party_pid AS other FROM coded a JOIN coded b ON levenshtein(a.code, b.code) <= 2
), reach AS (
    SELECT party_pid, party_pid AS other FROM spellings
    UNION
    SELECT reach.party_pid, links.other FROM reach JOIN links ON reach.other = links.party_pid
)
SELECT own.party_pid, own.n_records, first(other ORDER BY member.n_records DESC, other) AS usual_pid,
    count(*) AS cluster_size
FROM spellings own JOIN reach USING (party_pid) JOIN spellings member ON member.party_pid = other
GROUP BY own.party_pid, own.n_records
