-- Products after category 1 becomes 1001.
SELECT product_id, product_name, quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level, discontinued,
       CASE WHEN category_id = 1 THEN 1001 ELSE category_id END AS category_id
FROM products
