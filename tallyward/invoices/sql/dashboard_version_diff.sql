-- uses: invoice_dashboard, dashboard_incremental_refresh
SELECT *
FROM (
    SELECT customerno,
        unnest(['CONSUMABLES', 'HOMEBUILD', 'Other', 'PROFESSIONAL', 'SUPPLEMENT']) AS category,
        CASE WHEN b.customerno IS NULL THEN 'added' WHEN a.customerno IS NULL THEN 'removed'
            ELSE 'kept' END AS customer_status,
        unnest([b.consumables, b.homebuild, b.other, b.professional, b.supplement])
            AS amount_before,
        unnest([a.consumables, a.homebuild, a.other, a.professional, a.supplement])
            AS amount_after
    FROM invoice_dashboard b FULL JOIN dashboard_incremental_refresh a USING (customerno)
)
WHERE (amount_before IS NULL) <> (amount_after IS NULL)
    OR abs(amount_before - amount_after) > 0.0001
