-- uses: transfusion_audit
SELECT *, if(total = 0, 0, off_indication / total) AS rate
FROM (
    SELECT hospital, unnest(['red_cell', 'platelet', 'plasma']) AS product_class,
        unnest([red_cell_off_indication, platelet_off_indication, plasma_off_indication])
            AS off_indication,
        unnest([red_cell_total, platelet_total, plasma_total]) AS total
    FROM transfusion_audit
)
