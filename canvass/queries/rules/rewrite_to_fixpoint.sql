-- uses: nominating_organization
WITH RECURSIVE passes AS (
    SELECT nid AS org_nid, nid AS text, 0 AS n FROM nominating_organization
    UNION ALL
    SELECT org_nid, list_reduce(org_rules, lambda t, r: [replace(t[1], r[1], r[2])], [text])[1] AS rewritten, n + 1
    FROM passes, rule_lists
    WHERE n <= 10 AND rewritten <> text
)
SELECT org_nid, arg_max(text, n) FILTER (n <= 10) AS final_nid, least(max(n), 10) AS n_passes, max(n) <= 10 AS settled
FROM passes
GROUP BY org_nid
