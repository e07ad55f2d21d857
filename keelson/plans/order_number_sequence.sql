-- Consecutive numbers from 10248 in order-date order.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, order_date, 10247 + row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_id) AS new_number FROM cur
