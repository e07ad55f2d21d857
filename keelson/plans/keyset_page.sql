-- The ten current orders after order 10257.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, customer_id, order_date, freight FROM cur WHERE order_id > 10257 ORDER BY order_id LIMIT 10
