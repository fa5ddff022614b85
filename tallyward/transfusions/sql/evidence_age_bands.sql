-- uses: transfusion_findings
SELECT hospital, product_class,
    CASE
        WHEN no_evidence THEN 'no_evidence'
        WHEN age_seconds IS NULL THEN 'undated'
        WHEN age_seconds < 0 THEN 'after_issue'
        WHEN age_seconds <= 6 * 3600 THEN 'to_6h'
        WHEN age_seconds <= 12 * 3600 THEN 'to_12h'
        WHEN age_seconds <= 24 * 3600 THEN 'to_24h'
        WHEN age_seconds <= 48 * 3600 THEN 'to_48h'
        WHEN age_seconds <= 168 * 3600 THEN 'to_168h'
        ELSE 'older'
    END AS band,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY hospital, product_class) AS band_share
FROM transfusion_findings
GROUP BY hospital, product_class, band
