SELECT line_id, earlier // 1000 + 1 AS page_no, (earlier % 1000 + 1)::INTEGER AS row_in_page,
    if(count(*) OVER () <= 1000, 'page', page_no || '. page') AS page_name
FROM (
    SELECT line_id, row_number() OVER (ORDER BY booked_at NULLS LAST, line_id) - 1 AS earlier
    FROM invoice_lines
)
