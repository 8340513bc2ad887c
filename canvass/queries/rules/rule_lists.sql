SELECT
    coalesce(list([old_text, new_text] ORDER BY rule_no) FILTER (rule_set = 'header'), []) AS header_rules,
    coalesce(list([old_text, new_text] ORDER BY rule_no) FILTER (rule_set = 'organization'), []) AS org_rules
FROM rewrite_rules
