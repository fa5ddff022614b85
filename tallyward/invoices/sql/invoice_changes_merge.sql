SELECT * FROM invoice_lines ANTI JOIN invoice_changes USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at)
FROM invoice_changes
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1 AND change_type <> 'D'
