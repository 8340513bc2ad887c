-- uses: org_name_mapping, header_catalogue
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY rule_no) AS step FROM rewrite_rules
), inputs AS (
    SELECT 'organization' AS rule_set, upper(raw_name) AS text, n_records AS weight FROM org_name_mapping
    UNION ALL
    SELECT 'header', raw_header, n_cells FROM header_catalogue
), seen AS (
    SELECT *, 1 AS step FROM inputs
    UNION ALL
    SELECT rule_set, replace(text, old_text, new_text), weight, seen.step + 1
    FROM seen JOIN steps USING (rule_set, step)
)
SELECT rule_no, steps.rule_set, count(weight) AS n_inputs, coalesce(sum(weight), 0)::BIGINT AS n_cells
FROM steps LEFT JOIN seen
    ON seen.rule_set = steps.rule_set AND seen.step = steps.step AND old_text <> '' AND contains(text, old_text)
GROUP BY ALL
