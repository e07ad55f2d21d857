-- Ship regions with at least five orders.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT ship_region, COUNT(ship_region) AS no_of_orders, MIN(freight) AS min_freight, MAX(freight) AS max_freight
FROM cur GROUP BY ship_region HAVING COUNT(ship_region) >= 5
