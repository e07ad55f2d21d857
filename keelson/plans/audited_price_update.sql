-- Audit rows for raising product 3 by 10%.
SELECT row_number() OVER (ORDER BY product_id) AS audit_id, product_id, product_name, unit_price AS old_price,
       CAST(ROUND(unit_price * 1.1, 2) AS DECIMAL(10,2)) AS new_price,
       TIMESTAMP '2024-01-01 12:00:00' AS change_date, 'catalog_admin' AS user_name
FROM products WHERE product_id = 3
