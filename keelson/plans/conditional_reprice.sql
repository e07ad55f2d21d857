-- Active products with old and new prices.
SELECT product_id, product_name, unit_price AS old_price,
       CAST(ROUND(unit_price * CASE WHEN units_in_stock < 10 THEN 1.10 ELSE 0.95 END, 2) AS DECIMAL(10,2)) AS new_price
FROM products WHERE discontinued = 0
