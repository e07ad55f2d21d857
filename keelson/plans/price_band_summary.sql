-- Products per price band.
SELECT CASE WHEN unit_price < 20 THEN 'Low Price' WHEN unit_price < 50 THEN 'Medium Price' ELSE 'HIGH price' END AS price_category,
       COUNT(category_id) AS product_count,
       CAST(ROUND(SUM(unit_price) / NULLIF(COUNT(unit_price), 0), 2) AS DECIMAL(10,2)) AS avg_price
FROM products GROUP BY 1
