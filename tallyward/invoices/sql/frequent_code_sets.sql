-- uses: prepared_lines
WITH RECURSIVE items AS (
    SELECT DISTINCT invoiceno, main_category_code AS code
    FROM prepared_lines
    WHERE NOT is_bundle AND invoiceno IS NOT NULL AND main_category_code IS NOT NULL
), subsets (invoiceno, codes, last_code, set_size) AS (
    SELECT invoiceno, code, code, 1 FROM items
    UNION ALL
    SELECT invoiceno, codes || '+' || code, code, set_size + 1
    FROM subsets JOIN items USING (invoiceno)
    WHERE code > last_code AND set_size < 4
)
SELECT codes, set_size, count(*) AS invoices,
    count(*) / (SELECT count(DISTINCT invoiceno) FROM items) AS support
FROM subsets
WHERE set_size >= 2
GROUP BY codes, set_size
HAVING count(*) * 200 >= (SELECT count(DISTINCT invoiceno) FROM items)
