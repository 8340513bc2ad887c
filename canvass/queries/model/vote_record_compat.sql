-- uses: promote_headers, rule_lists
WITH without_serial AS (
    SELECT *, (meta_id, table_no, row_no) AS line FROM promote_headers
    QUALIFY (value = max(value) FILTER (variable = 'Serial') OVER (PARTITION BY line)) IS NOT TRUE
), without_scope AS (
    SELECT * FROM without_serial
    QUALIFY (value = max(value) FILTER (variable = 'index') OVER (PARTITION BY line)) IS NOT TRUE
), with_candidate AS (
    SELECT *, max(value) FILTER (variable = 'Candidate') OVER (PARTITION BY line) AS candidate
    FROM without_scope QUALIFY (value = candidate) IS NOT TRUE
), with_nominator AS (
    SELECT *, max(value) FILTER (variable = 'Nominated by') OVER (PARTITION BY line) AS nominated_by
    FROM with_candidate QUALIFY (value = nominated_by) IS NOT TRUE
), with_party_list AS (
    SELECT *, max(value) FILTER (variable = 'Party list') OVER (PARTITION BY line) AS party_list
    FROM with_nominator QUALIFY (value = party_list) IS NOT TRUE
), with_list_name AS (
    SELECT *, max(value) FILTER (variable = 'List name') OVER (PARTITION BY line) AS list_name,
        try_cast(regexp_extract(
            replace(value, chr(160), ''), '^[\s\v\x85\p{Z}]*([+-]?[0-9]{1,18})[\s\v\x85\p{Z}]*$', 1
        ) AS BIGINT) AS amount
    FROM with_party_list QUALIFY (value = list_name) IS NOT TRUE
)
SELECT printf('vi-%010d', row_number() OVER (ORDER BY meta_id, table_no, row_no, variable, amount) - 1) AS vid,
    amount AS vote_count,
    list_reduce(
        org_rules, lambda t, r: [replace(t[1], r[1], r[2])], [upper(concat(nominated_by, party_list, list_name))]
    )[1] AS org_nid,
    meta_id AS precinct_pid
FROM with_list_name, rule_lists
WHERE variable NOT IN ('Serial', 'index', 'Candidate', 'Nominated by', 'Party list', 'List name')
    AND amount IS NOT NULL
    AND coalesce(candidate, nominated_by, party_list, list_name) IS NOT NULL
    AND (nominated_by IS NULL OR party_list IS NULL OR list_name IS NULL)
