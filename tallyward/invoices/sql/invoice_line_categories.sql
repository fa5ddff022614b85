-- uses: prepared_lines
SELECT line_id, main_category_code, price_tag, payment_tag, category, is_billable
FROM prepared_lines
