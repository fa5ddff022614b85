SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT hospital AS HOSPITAL, region_name AS REGION_NAME, patient_id AS PATIENT_ID,
        product AS PRODUCT, history AS HISTORY, ward AS WARD,
        length(history)::VARCHAR AS HISTORY_CHARS
    FROM transfusions LEFT JOIN hospitals USING (hospital)
)
