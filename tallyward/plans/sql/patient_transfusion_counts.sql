SELECT hospital, patient_id, count(product) AS transfusions,
    rank() OVER (PARTITION BY hospital ORDER BY count(product) DESC) AS count_rank
FROM transfusions
WHERE patient_id IS NOT NULL
GROUP BY hospital, patient_id
