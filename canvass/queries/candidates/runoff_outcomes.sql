-- uses: located_votes
WITH leaders AS (
    SELECT election_year, region_name, main_name, is_second_round, candidate_cid, sum(vote_count)::BIGINT AS votes
    FROM located_votes
    WHERE is_individual AND candidate_cid IS NOT NULL
    GROUP BY election_year, region_name, main_name, is_second_round, candidate_cid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY election_year, region_name, main_name, is_second_round ORDER BY votes DESC, candidate_cid
    )
)
SELECT election_year, region_name, main_name,
    a.candidate_cid AS first_leader, a.votes AS first_leader_votes,
    b.candidate_cid AS second_leader, b.votes AS second_leader_votes,
    a.candidate_cid <> b.candidate_cid AS lead_changed
FROM leaders a JOIN leaders b USING (election_year, region_name, main_name)
WHERE NOT a.is_second_round AND b.is_second_round
