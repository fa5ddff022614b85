-- uses: customer_revenue
SELECT store_code, count(*) AS customers, sum(revenue) AS revenue,
    coalesce(
        left(regexp_replace(
            translate(store_code, 'çğıöşüÇĞİÖŞÜ', 'cgiosuCGIOSU'), '[^A-Za-z0-9]+', '-', 'g'), 60)
        || '-' || left(sha256(store_code), 16), 'unknown') || '.xlsx' AS file_name
FROM customer_revenue
GROUP BY store_code
