-- The lines with column names as extracts and database tables spell them.
SELECT line_id AS "LINE_ID", invoiceno AS "INVOICENO", booked_at AS "BOOKED_AT",
    customerno AS "CUSTOMERNO", date_tag AS "DATE_TAG", main_category_code AS "MAIN_CATEGORY_CODE",
    price_tag AS "PRICE_TAG", payment_tag AS "PAYMENT_TAG", revenue AS "REVENUE",
    price_no_discount AS "PRICE_NO_DISCOUNT", enter_date AS "ENTER_DATE",
    leave_date AS "LEAVE_DATE", birth_date AS "BIRTH_DATE", state AS "STATE", gender AS "GENDER",
    store_code AS "STORE_CODE", store_name AS "STORE_NAME", name_surname AS "NAME_SURNAME",
    seller_name AS "SELLER_NAME"
FROM invoice_lines
