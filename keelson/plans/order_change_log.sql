-- Each later version of an order beside the version it replaced.
WITH v AS (SELECT DISTINCT order_id, loaded_at, shipped_date, freight FROM shop_orders)
SELECT order_id, lag(loaded_at) OVER w AS previous_loaded_at, loaded_at,
       lag(shipped_date) OVER w AS old_shipped_date, shipped_date AS new_shipped_date,
       lag(freight) OVER w AS old_freight, freight AS new_freight
FROM v
WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
QUALIFY lag(loaded_at) OVER w IS NOT NULL
