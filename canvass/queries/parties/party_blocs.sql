-- uses: affiliation
WITH RECURSIVE links AS (
    SELECT DISTINCT a.party_pid, b.party_pid AS partner
    FROM affiliation a JOIN affiliation b USING (org_nid)
    WHERE a.party_pid <> '' AND b.party_pid <> ''
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.party_pid, links.partner FROM reach JOIN links ON reach.partner = links.party_pid
), blocs AS (
    SELECT party_pid, min(partner) AS bloc_pid FROM reach GROUP BY party_pid
)
SELECT *, count(*) OVER (PARTITION BY bloc_pid) AS bloc_size FROM blocs
