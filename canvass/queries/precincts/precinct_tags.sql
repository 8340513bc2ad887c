WITH pieces AS (
    SELECT meta_id,
        string_split(lower(replace(replace(replace(info, chr(160), ''), '  ', ' '), ' - ', ' + ')), '+') AS tags
    FROM precinct_meta
)
SELECT meta_id, (generate_subscripts(tags, 1) - 1)::INT AS tag_no,
    regexp_replace(unnest(tags), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS tag
FROM pieces
