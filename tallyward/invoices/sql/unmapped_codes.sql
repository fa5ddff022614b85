-- uses: allocated_lines
SELECT main_category_code, count(*) AS lines, count(DISTINCT customerno) AS customers,
    coalesce(sum(allocated_revenue), 0) AS revenue,
    min(booked_at) AS first_booked_at, max(booked_at) AS last_booked_at
FROM allocated_lines
WHERE is_billable AND category = 'Other'
GROUP BY main_category_code
