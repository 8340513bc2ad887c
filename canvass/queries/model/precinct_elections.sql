SELECT *, year(held_date)::INT AS election_year,
    'hun-' || year(held_date) || if(is_individual, '-indiv-', '-party-') || if(is_second_round, '2', '1') AS eid
FROM precinct_meta
