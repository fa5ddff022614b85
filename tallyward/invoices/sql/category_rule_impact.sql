-- uses: recategorised_lines
SELECT rule_set, default_category, new_category, count(*) AS lines,
    coalesce(sum(allocated_revenue), 0) AS revenue
FROM recategorised_lines
GROUP BY ALL
