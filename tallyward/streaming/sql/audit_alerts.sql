-- uses: transfusion_findings
SELECT DISTINCT hospital, patient_id, product_class, issued_at::DATE AS issue_day, reason
FROM transfusion_findings UNPIVOT (raised FOR reason IN (off_indication, no_evidence, stale))
WHERE raised
