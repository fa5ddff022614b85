-- Typed and labelled lines, with the prices also as exact decimals.
-- uses: source_lines
WITH texts AS (
    SELECT line_id, booked_at, nullif(COLUMNS(* EXCLUDE (line_id, booked_at)), '')
    FROM source_lines
), numbers AS (
    SELECT text, trim(text)::DOUBLE AS number, try_cast(trim(text) AS DECIMAL(30, 10)) AS exact
    FROM (SELECT DISTINCT unnest([revenue, price_no_discount]) AS text FROM texts)
    WHERE regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
), times AS (
    SELECT text, try_strptime(trim(text), [
        '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
        '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) AS moment
    FROM (SELECT DISTINCT unnest([enter_date, leave_date, birth_date]) AS text FROM texts)
    WHERE regexp_full_match(
        text, ' *(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})( \d\d?:\d\d(:\d\d)?)? *')
), typed AS (
    SELECT texts.* REPLACE (
            CASE WHEN regexp_full_match(price_tag, ' *[+-]?[0-9]+ *')
                THEN try_cast(trim(price_tag) AS BIGINT) END AS price_tag,
            charged.number AS revenue,
            listed.number AS price_no_discount,
            entered.moment::DATE AS enter_date,
            departed.moment::DATE AS leave_date,
            born.moment AS birth_date,
            CASE store_name WHEN 'Aadvark' THEN 'ADVRK' ELSE store_name END AS store_name),
        charged.exact AS amount,
        listed.exact AS list_amount
    FROM texts
    LEFT JOIN numbers charged ON charged.text = texts.revenue
    LEFT JOIN numbers listed ON listed.text = texts.price_no_discount
    LEFT JOIN times entered ON entered.text = texts.enter_date
    LEFT JOIN times departed ON departed.text = texts.leave_date
    LEFT JOIN times born ON born.text = texts.birth_date
)
SELECT *,
    'DHL' AS operation,
    coalesce(customerno, 'nan') || coalesce(date_tag, 'nan') AS session_no,
    (year(enter_date) - year(birth_date))::INTEGER AS age,
    coalesce(main_category_code IN ('115', '129', '147', '161')
        OR main_category_code = '44' AND price_tag >= 25, false) AS is_bundle,
    coalesce(payment_tag = 'P', false) AS is_component,
    NOT is_bundle AND coalesce(payment_tag NOT IN ('M', 'S', 'X'), true) AS is_billable,
    coalesce(main_category_code = '04' AND price_tag = 1, false) AS is_seller_fee,
    coalesce(main_category_code = '45', false) AS is_depot_fee,
    CASE
        WHEN main_category_code IN (
            '102', '108', '109', '110', '111', '112', '114', '115', '116', '117', '120', '121',
            '123', '124', '125', '129', '132', '133', '134', '136', '141', '149', '150', '157',
            '166', '175', '179', '182') THEN 'SUPPLEMENT'
        WHEN main_category_code IN ('113', '122', '128', '145', '163') THEN 'CONSUMABLES'
        WHEN main_category_code IN ('103', '118', '135')
            OR main_category_code = '04' AND price_tag IN (70, 100) THEN 'HOMEBUILD'
        WHEN main_category_code IN ('106', '107', '131', '154', '181')
            OR main_category_code = '04' AND price_tag BETWEEN 10 AND 60 THEN 'PROFESSIONAL'
        ELSE 'Other'
    END AS category
FROM typed
