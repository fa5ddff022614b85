-- uses: transfusion_findings
WITH months AS (
    SELECT hospital, product_class, date_trunc('month', issued_at)::DATE AS issue_month,
        count(*) FILTER (off_indication) AS off_indication, count(*) AS total
    FROM transfusion_findings
    WHERE issued_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.off_indication / this.total AS rate,
    max(near.off_indication / near.total)
        FILTER (date_diff('month', near.issue_month, this.issue_month) = 1) AS previous_rate,
    sum(near.off_indication) / sum(near.total) AS three_month_rate
FROM months this
JOIN months near USING (hospital, product_class)
WHERE date_diff('month', near.issue_month, this.issue_month) BETWEEN 0 AND 2
GROUP BY ALL
