-- uses: revision_cells, rule_lists
WITH headers AS (
    SELECT revision_id, table_no, variable, max(value) AS header
    FROM revision_cells
    WHERE length(variable) <= 3 AND row_no = 0
    GROUP BY ALL
), promoted AS (
    SELECT revision_id, inst_url, table_no, row_no, value,
        coalesce(header, replace(variable, 'Serial', 'index')) AS name,
        try_cast(regexp_extract(
            replace(value, chr(160), ''), '^[\s\v\x85\p{Z}]*([+-]?[0-9]{1,18})[\s\v\x85\p{Z}]*$', 1
        ) AS BIGINT) AS amount
    FROM revision_cells LEFT JOIN headers USING (revision_id, table_no, variable)
    WHERE NOT (length(variable) <= 3 AND row_no = 0) AND (value = header) IS NOT TRUE
), labels AS (
    SELECT revision_id, table_no, row_no,
        max(value) FILTER (name = 'Candidate') AS candidate,
        max(value) FILTER (name = 'Nominated by') AS nominated_by,
        max(value) FILTER (name = 'Party list') AS party_list,
        max(value) FILTER (name = 'List name') AS list_name
    FROM promoted
    GROUP BY ALL
)
SELECT revision_id, inst_url AS precinct_pid, amount AS vote_count,
    list_reduce(
        org_rules, lambda t, r: [replace(t[1], r[1], r[2])], [upper(concat(nominated_by, party_list, list_name))]
    )[1] AS org_nid
FROM promoted JOIN labels USING (revision_id, table_no, row_no), rule_lists
WHERE name NOT IN ('Serial', 'index', 'Candidate', 'Nominated by', 'Party list', 'List name')
    AND amount IS NOT NULL
    AND coalesce(candidate, nominated_by, party_list, list_name) IS NOT NULL
    AND (nominated_by IS NULL OR party_list IS NULL OR list_name IS NULL)
