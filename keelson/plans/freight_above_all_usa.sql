-- Non-USA orders above every USA freight.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, ship_country, freight FROM cur
WHERE ship_country IS NOT NULL AND ship_country <> 'USA'
  AND freight > ALL (SELECT freight FROM cur WHERE ship_country = 'USA')
