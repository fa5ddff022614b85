-- uses: allocated_lines
SELECT line_id, customerno, date_tag, session_no, payment_tag, is_bundle, revenue, ratio,
    allocated_revenue
FROM allocated_lines
