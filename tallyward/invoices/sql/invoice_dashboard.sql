-- uses: allocated_lines
SELECT customerno,
    min(session_no) AS session_no,
    any_value(state ORDER BY session_no, line_id) AS state,
    any_value(gender ORDER BY session_no, line_id) AS gender,
    any_value(age ORDER BY session_no, line_id) AS age,
    any_value(store_code ORDER BY session_no, line_id) AS store_code,
    any_value(store_name ORDER BY session_no, line_id) AS store_name,
    any_value(operation ORDER BY session_no, line_id) AS operation,
    any_value(name_surname ORDER BY session_no, line_id) AS name_surname,
    any_value(seller_name ORDER BY session_no, line_id) AS seller_name,
    any_value(enter_date ORDER BY session_no, line_id) AS enter_date,
    any_value(leave_date ORDER BY session_no, line_id) AS leave_date,
    if(bool_or(is_seller_fee), 'YES', 'NO') AS seller_fee_includes,
    if(bool_or(is_depot_fee), 'YES', 'NO') AS depot_fee_includes,
    sum(billed) FILTER (category = 'CONSUMABLES') AS consumables,
    sum(billed) FILTER (category = 'HOMEBUILD') AS homebuild,
    sum(billed) FILTER (category = 'Other') AS other,
    sum(billed) FILTER (category = 'PROFESSIONAL') AS professional,
    sum(billed) FILTER (category = 'SUPPLEMENT') AS supplement
FROM (
    SELECT *, CASE WHEN is_billable THEN coalesce(allocated_revenue, 0) END AS billed
    FROM allocated_lines
)
WHERE customerno IS NOT NULL
GROUP BY customerno
