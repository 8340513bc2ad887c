-- uses: affiliation
SELECT DISTINCT party_pid AS pid FROM affiliation
