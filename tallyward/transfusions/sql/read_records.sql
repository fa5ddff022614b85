-- Every transfusion record with its times and lab values read from the text.
SELECT *,
    CASE WHEN regexp_full_match(
            issued_at, ' *(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})( \d\d?:\d\d(:\d\d)?)? *')
        THEN try_strptime(trim(issued_at), [
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
            '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) END AS issue_time,
    nullif(regexp_extract(history, '\d+\.\d+\.\d+ \d+:\d+'), '') AS stamp,
    CASE WHEN regexp_full_match(stamp, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d')
        THEN try_strptime(stamp, '%d.%m.%Y %H:%M') END AS evidence_at,
    date_diff('second', evidence_at, issue_time) AS age_seconds,
    try_cast(regexp_extract(history, 'HGB = (\d+(\.\d+)?)', 1) AS DOUBLE) AS hgb,
    try_cast(regexp_extract(history, 'PLT = (\d+(\.\d+)?)', 1) AS DOUBLE) AS plt,
    try_cast(regexp_extract(history, 'aPTT = (\d+(\.\d+)?)', 1) AS DOUBLE) AS aptt,
    try_cast(regexp_extract(history, 'PT = (\d+(\.\d+)?)', 1) AS DOUBLE) AS pt,
    try_cast(regexp_extract(history, 'INR = (\d+(\.\d+)?)', 1) AS DOUBLE) AS inr,
    coalesce(contains(product, 'ritrosit'), false) AS red_cell,
    coalesce(contains(product, 'rombosit') OR contains(product, 'PLT'), false) AS platelet,
    coalesce(contains(product, 'lazma'), false) AS plasma
FROM transfusions
