-- uses: lines_after_cutoff
WITH placed AS (
    SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1) // 1048575 + 1 AS page
    FROM lines_after_cutoff
    UNION ALL
    SELECT NULL, 1
)
SELECT page::INTEGER AS page_no,
    if(count(*) OVER () = 1, 'page', page || '. page') AS sheet_name,
    count(line_id) AS data_rows, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
    printf('page-%06d.xlsx', page) AS file_name
FROM placed
GROUP BY page
