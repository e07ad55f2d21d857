-- Orders of 2023 with freight over 50 or shipped.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, order_date, freight, shipped_date, CAST(year(order_date) AS INTEGER) AS order_year
FROM cur WHERE year(order_date) = 2023 AND (freight > 50 OR shipped_date IS NOT NULL)
