WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines
                 WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, companion_id, orders_together,
       row_number() OVER (PARTITION BY p.product_id ORDER BY orders_together DESC, companion_id) AS companion_rank,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (h.n * c.n) AS lift
FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held c ON c.product_id = p.companion_id
QUALIFY companion_rank <= 5
