-- Products after upserting the latest staged row per key.
WITH s0 AS (SELECT DISTINCT * FROM product_updates WHERE product_id IS NOT NULL),
s AS (SELECT * EXCLUDE (unit_price), CAST(ROUND(CAST(unit_price AS DOUBLE), 2) AS DECIMAL(10,2)) AS unit_price FROM s0
      QUALIFY staged_at = max(staged_at) OVER (PARTITION BY product_id))
SELECT COALESCE(p.product_id, s.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.product_name ELSE p.product_name END AS product_name,
       CASE WHEN s.product_id IS NOT NULL THEN s.quantity_per_unit ELSE p.quantity_per_unit END AS quantity_per_unit,
       CASE WHEN s.product_id IS NOT NULL THEN s.unit_price ELSE p.unit_price END AS unit_price,
       p.units_in_stock, p.units_on_order, p.reorder_level,
       CASE WHEN s.product_id IS NOT NULL THEN s.discontinued ELSE p.discontinued END AS discontinued,
       CASE WHEN s.product_id IS NOT NULL THEN s.category_id ELSE p.category_id END AS category_id
FROM products p FULL OUTER JOIN s ON p.product_id = s.product_id
