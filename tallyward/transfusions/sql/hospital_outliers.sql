-- uses: transfusion_findings
WITH own AS (
    SELECT hospital, product_class, count(*) FILTER (off_indication) AS off_indication,
        count(*) AS total
    FROM transfusion_findings
    GROUP BY ALL
), overall AS (
    SELECT product_class, count(*) FILTER (off_indication) / count(*) AS overall_rate
    FROM transfusion_findings
    GROUP BY ALL
)
SELECT *, total * overall_rate AS expected,
    CASE WHEN off_indication / total = overall_rate THEN 0
        ELSE (off_indication - expected) / sqrt(expected * (1 - overall_rate)) END AS z_score,
    CASE WHEN z_score > 3 THEN 'high' WHEN z_score < -3 THEN 'low' ELSE 'usual' END AS verdict
FROM own JOIN overall USING (product_class)
