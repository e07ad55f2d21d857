WITH current AS (SELECT order_id, order_date FROM (SELECT DISTINCT order_id, order_date, shipped_date, loaded_at FROM shop_orders)
                 QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1 AND shipped_date IS NULL),
asked AS (SELECT order_id, product_id, order_date, sum(quantity) AS quantity
          FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) JOIN current USING (order_id) GROUP BY ALL),
queued AS (SELECT a.*, greatest(coalesce(units_in_stock, 0), 0) AS stock,
                  sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS so_far
           FROM asked a JOIN products USING (product_id)),
filled AS (SELECT *, greatest(0, least(quantity, stock - (so_far - quantity))) AS allocated FROM queued)
SELECT order_id, product_id, order_date, quantity::BIGINT AS quantity, allocated::BIGINT AS allocated,
       (quantity - allocated)::BIGINT AS backordered
FROM filled
