-- Net sales per order month and category; a line without price or discount has no amount.
WITH o AS (SELECT order_id, CAST(date_trunc('month', arg_max(order_date, loaded_at)) AS DATE) AS order_month FROM shop_orders GROUP BY order_id),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_month, category_id, COUNT(DISTINCT l.order_id) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(l.unit_price * quantity * (1 - discount) AS DECIMAL(28,4))) AS DECIMAL(38,4)) AS net_sales,
       COUNT(*) FILTER (l.unit_price IS NULL OR discount IS NULL) AS unpriced_lines
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
GROUP BY order_month, category_id
