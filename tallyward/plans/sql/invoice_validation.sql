-- uses: prepared_lines
WITH cells AS (
    SELECT line_id,
        unnest(['customerno', 'date_tag', 'price_tag', 'revenue', 'price_no_discount',
            'enter_date', 'leave_date', 'birth_date', 'invoiceno']) AS column_name,
        unnest([raw.customerno, raw.date_tag, raw.price_tag, raw.revenue, raw.price_no_discount,
            raw.enter_date, raw.leave_date, raw.birth_date, raw.invoiceno]) AS raw_value,
        unnest([false, false, typed.price_tag IS NULL, typed.revenue IS NULL,
            typed.price_no_discount IS NULL, typed.enter_date IS NULL, typed.leave_date IS NULL,
            typed.birth_date IS NULL, false]) AS gives_no_value
    FROM invoice_lines raw JOIN prepared_lines typed USING (line_id)
)
SELECT line_id, column_name,
    CASE
        WHEN coalesce(raw_value, '') = '' THEN
            CASE WHEN column_name IN ('customerno', 'date_tag', 'price_tag', 'revenue')
                THEN 'missing' END
        WHEN gives_no_value THEN 'unreadable'
        WHEN column_name = 'invoiceno' AND length(raw_value) > 20 THEN 'too_long'
    END AS problem,
    raw_value
FROM cells
WHERE problem IS NOT NULL
