-- Category 1 raised by 10% unless a new price would exceed 50.
WITH c AS (
    SELECT product_id, product_name, quantity_per_unit,
           CASE WHEN category_id = 1 THEN CAST(ROUND(unit_price * 1.1, 2) AS DECIMAL(10,2)) ELSE unit_price END AS unit_price,
           units_in_stock, units_on_order, reorder_level, discontinued, category_id
    FROM products
), bad AS (SELECT COUNT(*) AS n FROM c WHERE category_id = 1 AND unit_price > 50)
SELECT * FROM c WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT * FROM products WHERE (SELECT n FROM bad) > 0
