-- Orders 11 to 20 by order id.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT * FROM (SELECT row_number() OVER (ORDER BY order_id) AS position, order_id, customer_id, order_date, freight FROM cur)
WHERE position BETWEEN 11 AND 20
