-- Products after a 10% raise of low-stock active products.
SELECT product_id, product_name, quantity_per_unit,
       CASE WHEN discontinued = 0 AND units_in_stock < 10 THEN CAST(ROUND(unit_price * 1.1, 2) AS DECIMAL(10,2)) ELSE unit_price END AS unit_price,
       units_in_stock, units_on_order, reorder_level, discontinued, category_id
FROM products
