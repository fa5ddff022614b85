-- uses: prepared_lines
WITH dated AS (
    SELECT customerno, is_bundle, date_trunc('month', booked_at)::DATE AS booked_month,
        date_trunc('month', min(booked_at) OVER (PARTITION BY customerno))::DATE AS cohort_month
    FROM prepared_lines
    WHERE customerno IS NOT NULL AND booked_at IS NOT NULL
), cohorts AS (
    SELECT customerno, bool_or(is_bundle) AS began_with_bundle,
        count(*) OVER (PARTITION BY cohort_month, bool_or(is_bundle)) AS cohort_customers
    FROM dated
    WHERE booked_month = cohort_month
    GROUP BY customerno, cohort_month
)
SELECT cohort_month, began_with_bundle,
    date_diff('month', cohort_month, booked_month)::INTEGER AS months_since,
    count(DISTINCT customerno) AS active_customers, cohort_customers,
    active_customers / cohort_customers AS retention
FROM dated JOIN cohorts USING (customerno)
GROUP BY cohort_month, began_with_bundle, booked_month, cohort_customers
