-- Distinct order lines whose order and product exist.
SELECT DISTINCT * FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM shop_orders) AND l.product_id IN (SELECT product_id FROM products)
