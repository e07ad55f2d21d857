-- Products after the conditional merge of the latest staged rows.
WITH s0 AS (SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL),
s AS (SELECT * EXCLUDE (unit_price), CAST(ROUND(CAST(unit_price AS DOUBLE), 2) AS DECIMAL(10,2)) AS unit_price FROM s0
      QUALIFY staged_at = max(staged_at) OVER (PARTITION BY product_id))
SELECT p.product_id, p.product_name, p.quantity_per_unit,
       CASE WHEN s.discontinued = 0 THEN s.unit_price ELSE p.unit_price END AS unit_price,
       p.units_in_stock, p.units_on_order, p.reorder_level,
       CASE WHEN s.discontinued = 0 THEN s.discontinued ELSE p.discontinued END AS discontinued,
       p.category_id
FROM products p LEFT JOIN s ON p.product_id = s.product_id
WHERE s.discontinued IS DISTINCT FROM 1
UNION ALL
SELECT s.product_id, s.product_name, s.quantity_per_unit, s.unit_price, NULL, NULL, NULL, s.discontinued, s.category_id
FROM s WHERE s.discontinued = 0 AND s.product_id NOT IN (SELECT product_id FROM products)
