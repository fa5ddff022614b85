-- uses: prepared_lines
SELECT line_id, invoiceno, booked_at, customerno, date_tag, main_category_code, price_tag,
    payment_tag, revenue, price_no_discount, enter_date, leave_date, birth_date, state, gender,
    store_code, store_name, name_surname, seller_name, operation, session_no, age, is_bundle
FROM prepared_lines
