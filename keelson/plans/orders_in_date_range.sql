-- Orders placed in 2023.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT * FROM cur WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
