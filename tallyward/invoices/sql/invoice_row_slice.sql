SELECT row_number() OVER (ORDER BY booked_at NULLS LAST, line_id) AS row_no, *
FROM invoice_lines
QUALIFY row_no BETWEEN 1001 AND 1500
