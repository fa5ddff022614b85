SELECT line_id, min(line_id) OVER same AS original_line_id, count(*) OVER same AS copies,
    customerno, invoiceno, revenue
FROM invoice_lines
WINDOW same AS (
    PARTITION BY invoiceno, booked_at, customerno, date_tag, main_category_code, price_tag,
        payment_tag, revenue, price_no_discount, enter_date, leave_date, birth_date, state,
        gender, store_code, store_name, name_surname, seller_name)
QUALIFY line_id > original_line_id
