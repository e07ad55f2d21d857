-- Stock value of each product id on order lines; null when the id is not a product.
WITH ids AS (SELECT DISTINCT product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT ids.product_id, CAST(ROUND(p.unit_price * p.units_in_stock, 2) AS DECIMAL(12,2)) AS total_cost
FROM ids LEFT JOIN products p ON ids.product_id = p.product_id
