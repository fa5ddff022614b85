-- uses: allocated_lines
WITH months AS (
    SELECT store_code, category, date_trunc('month', booked_at)::DATE AS booked_month,
        coalesce(sum(allocated_revenue), 0) AS revenue
    FROM allocated_lines
    WHERE is_billable AND booked_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, previous.revenue AS previous_revenue,
    sum(this.revenue) OVER (
        PARTITION BY this.store_code, this.category, year(this.booked_month)
        ORDER BY this.booked_month) AS year_to_date
FROM months this
LEFT JOIN months previous
    ON previous.store_code IS NOT DISTINCT FROM this.store_code
    AND previous.category = this.category
    AND previous.booked_month + INTERVAL 1 MONTH = this.booked_month
