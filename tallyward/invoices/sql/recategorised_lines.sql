-- Every billable line once per rule set, with the category that the set gives it.
-- uses: allocated_lines
SELECT line.rule_set, line.line_id, line.customerno, line.allocated_revenue,
    line.category AS default_category,
    coalesce(arg_max(rule.category, rule.rule_id), 'Other') AS new_category
FROM (
    SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM category_rules)) AS rule_set
    FROM allocated_lines
    WHERE is_billable
) line
LEFT JOIN category_rules rule
    ON rule.rule_set = line.rule_set
    AND rule.main_category_code = line.main_category_code
    AND (rule.min_tag IS NULL OR line.price_tag >= rule.min_tag)
    AND (rule.max_tag IS NULL OR line.price_tag <= rule.max_tag)
GROUP BY ALL
