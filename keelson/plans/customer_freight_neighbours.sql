-- Previous and next freight within each customer's orders.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, customer_id, order_date, freight,
       lag(freight) OVER w AS previous_order_freight,
       CAST(freight - lag(freight) OVER w AS DECIMAL(11,2)) AS freight_difference,
       lead(freight) OVER w AS next_order_freight
FROM cur WINDOW w AS (PARTITION BY customer_id ORDER BY order_id)
