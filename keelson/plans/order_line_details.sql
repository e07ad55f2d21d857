-- Order lines with order date, product name and customer company.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT l.order_id, l.quantity, o.order_date, p.product_name, c.company_name AS customer
FROM order_lines l JOIN cur o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
JOIN shop_customers c ON o.customer_id = c.customer_id
